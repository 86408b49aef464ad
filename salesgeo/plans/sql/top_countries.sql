-- with: split_lines, typed_lines, block_ranges, country_ids, block_country_ranges, country_range_index
SELECT country, sum(price) AS sales
FROM (SELECT g.price, CASE WHEN g.ip <= x.hi THEN x.label END AS country
      FROM (SELECT * FROM typed_lines WHERE price IS NOT NULL AND ip IS NOT NULL) g
      ASOF LEFT JOIN country_range_index x ON g.ip >= x.lo)
GROUP BY country ORDER BY sales DESC, country ASC NULLS LAST LIMIT 10
