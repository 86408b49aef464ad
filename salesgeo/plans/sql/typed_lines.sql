-- with: split_lines
-- Lines of at least six fields with id, price, address key and trimmed-address key typed.
SELECT file_path, line_no, arrived_at, line,
       CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN nullif(TRY_CAST(p[1] AS BIGINT), -1) END AS id,
       p[2] AS category, p[3] AS name,
       nullif(CASE
         WHEN NOT coalesce(regexp_full_match(trim(p[4]), '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)'), false) THEN NULL
         WHEN regexp_full_match(trim(p[4]), '[+-]?NaN') THEN 'NaN'::DOUBLE
         WHEN trim(p[4]) = '-Infinity' THEN '-Infinity'::DOUBLE
         WHEN regexp_full_match(trim(p[4]), '\+?Infinity') THEN 'Infinity'::DOUBLE
         ELSE TRY_CAST(regexp_replace(trim(p[4]), '[dDfF]$', '') AS DOUBLE) END, -1.0) AS price,
       p[5] AS date, p[6] AS ipaddr,
       CASE WHEN p[6] IS NULL OR p[6] = '' THEN NULL
         WHEN regexp_replace(p[6], '\.+\z', '') = '' THEN 0
         WHEN len(list_filter(string_split(regexp_replace(p[6], '\.+\z', ''), '.'),
                  lambda x: NOT coalesce(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL, false))) = 0
           THEN CAST(list_sum(list_transform(string_split(regexp_replace(p[6], '\.+\z', ''), '.'),
                  lambda x, i: CAST(trunc(TRY_CAST(x AS BIGINT) * pow(256, 4 - i)) AS BIGINT))) AS BIGINT)
    END AS ip,
       CASE WHEN regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') IS NULL OR regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN NULL
         WHEN regexp_replace(regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.+\z', '') = '' THEN 0
         WHEN len(list_filter(string_split(regexp_replace(regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.+\z', ''), '.'),
                  lambda x: NOT coalesce(regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL, false))) = 0
           THEN CAST(list_sum(list_transform(string_split(regexp_replace(regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '\.+\z', ''), '.'),
                  lambda x, i: CAST(trunc(TRY_CAST(x AS BIGINT) * pow(256, 4 - i)) AS BIGINT))) AS BIGINT)
    END AS code_key
FROM split_lines
WHERE n_fields >= 6
