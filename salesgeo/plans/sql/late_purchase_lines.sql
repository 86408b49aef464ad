-- with: split_lines, typed_lines, valid_lines
SELECT arrival_day, count(*) AS lines,
       count(*) FILTER (WHERE event_day IS NULL) AS undated,
       count(*) FILTER (WHERE arrival_day - event_day >= 1) AS late_lines,
       CAST(max(arrival_day - event_day) AS INTEGER) AS max_lateness
FROM (SELECT CAST(arrived_at AS DATE) AS arrival_day, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS event_day FROM valid_lines)
GROUP BY arrival_day
