-- with: split_lines, typed_lines, valid_lines, clean_lines
SELECT ip, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS purchases, sum(price) AS sales,
       count(DISTINCT category) AS categories
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
  FROM (
    SELECT *, CASE WHEN event_time < lag(event_time) OVER (PARTITION BY ip ORDER BY event_time) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM clean_lines WHERE ip IS NOT NULL AND event_time IS NOT NULL
  )
)
GROUP BY ip, session
