-- with: split_lines, typed_lines, valid_lines, clean_lines, shared_24, shared_16, shared_8
SELECT CASE WHEN s24.net IS NOT NULL THEN concat_ws('.', ip >> 24, (ip >> 16) % 256, (ip >> 8) % 256, 0) || '/24'
            WHEN s16.net IS NOT NULL THEN concat_ws('.', ip >> 24, (ip >> 16) % 256, 0, 0) || '/16'
            WHEN s8.net IS NOT NULL THEN concat_ws('.', ip >> 24, 0, 0, 0) || '/8' END AS network,
       category, name, price, CAST(event_time AS DATE) AS event_day
FROM clean_lines
LEFT JOIN shared_24 AS s24 ON ip BETWEEN 0 AND 4294967295 AND ip >> 8 = s24.net
LEFT JOIN shared_16 AS s16 ON ip BETWEEN 0 AND 4294967295 AND ip >> 16 = s16.net
LEFT JOIN shared_8 AS s8 ON ip BETWEEN 0 AND 4294967295 AND ip >> 24 = s8.net
