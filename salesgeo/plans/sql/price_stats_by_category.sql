-- with: split_lines, typed_lines, valid_lines
SELECT category, count(*) AS purchases,
       count(*) FILTER (WHERE isfinite(price)) AS priced,
       min(price) FILTER (WHERE isfinite(price)) AS min_price,
       max(price) FILTER (WHERE isfinite(price)) AS max_price,
       avg(price) FILTER (WHERE isfinite(price)) AS mean_price,
       count(*) FILTER (WHERE isfinite(price) AND price < 0) AS refunds,
       count(*) FILTER (WHERE NOT isfinite(price)) AS nonfinite
FROM valid_lines GROUP BY category
