-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index
SELECT t.ip, t.sales, t.purchases, CASE WHEN t.ip <= x.hi THEN x.label END AS country
FROM (SELECT ip, sum(price) AS sales, count(*) AS purchases FROM valid_lines
      WHERE ip IS NOT NULL AND isfinite(price) GROUP BY ip ORDER BY sales DESC, ip ASC LIMIT 20) t
ASOF LEFT JOIN country_range_index x ON t.ip >= x.lo
