-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT country, day, count(DISTINCT CASE WHEN event_day = day THEN ip END) AS buyers_day, count(DISTINCT ip) AS buyers_week
FROM (
  SELECT country, ip, event_day, event_day + CAST(unnest(range(7)) AS INTEGER) AS day, max(event_day) OVER () AS last_day
  FROM (
    SELECT country, ip, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS event_day
    FROM valid_with_country WHERE ip IS NOT NULL
  ) WHERE event_day IS NOT NULL
)
WHERE day <= last_day
GROUP BY country, day
