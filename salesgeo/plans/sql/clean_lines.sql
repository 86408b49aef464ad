-- with: split_lines, typed_lines, valid_lines
-- Valid purchases at their first delivery, with unified categories and event time.
SELECT file_path, line_no, arrived_at, id, lower(trim(nfc_normalize(category))) AS category, name, price,
       CASE WHEN regexp_full_match(date, '\S{10} \S{8}|\S{10}T\S{8}Z')
            THEN try_strptime(left(replace(date, 'T', ' '), 19), '%Y-%m-%d %H:%M:%S') END AS event_time, ip
FROM valid_lines
QUALIFY row_number() OVER (PARTITION BY line ORDER BY arrived_at, file_path, line_no) = 1
