-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index
SELECT run_day, 'top_categories' AS report, category, NULL::VARCHAR AS product_name, NULL::VARCHAR AS country, quantity, NULL::DOUBLE AS sales
FROM (SELECT CAST(arrived_at AS DATE) AS run_day, category, count(*) AS quantity FROM valid_lines GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY quantity DESC, category) <= 10
UNION ALL
SELECT run_day, 'top_products', category, name, NULL, NULL, NULL
FROM (SELECT CAST(arrived_at AS DATE) AS run_day, category, name, count(*) AS quantity FROM valid_lines GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY run_day, category ORDER BY quantity DESC, name) <= 10
UNION ALL
SELECT run_day, 'top_countries', NULL, NULL, country, NULL, sales
FROM (
  SELECT CAST(arrived_at AS DATE) AS run_day, CASE WHEN v.ip <= x.hi THEN x.label END AS country, sum(price) AS sales
  FROM (SELECT * FROM typed_lines WHERE price IS NOT NULL AND ip IS NOT NULL) v ASOF LEFT JOIN country_range_index x ON v.ip >= x.lo
  GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY sales DESC, country NULLS LAST) <= 10
