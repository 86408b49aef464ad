-- with: split_lines, typed_lines, valid_lines
SELECT event_day, lag_days::INTEGER AS lag_days,
       (sum(n) OVER upto)::BIGINT AS purchases_known, sum(s) OVER upto AS sales_known,
       (sum(n) OVER upto) / (sum(n) OVER (PARTITION BY event_day)) AS share_known
FROM (
  SELECT event_day, date_diff('day', event_day, first::DATE) AS lag_days, count(*) AS n, sum(price) AS s
  FROM (SELECT line, any_value(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END) AS event_day, any_value(price) AS price, min(arrived_at) AS first
        FROM valid_lines WHERE isfinite(price) GROUP BY line)
  WHERE event_day IS NOT NULL GROUP BY ALL
)
WINDOW upto AS (PARTITION BY event_day ORDER BY lag_days)
