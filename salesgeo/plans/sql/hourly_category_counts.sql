-- with: split_lines, typed_lines, valid_lines
SELECT date_trunc('hour', arrived_at) AS window_start, category, count(*) AS quantity FROM valid_lines GROUP BY ALL
