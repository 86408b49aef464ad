-- with: split_lines, typed_lines, valid_lines
SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS event_day, category, count(*) AS quantity FROM valid_lines GROUP BY ALL
