-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'all' END AS level,
       continent, country, sum(price) AS sales, count(*) AS purchases
FROM (SELECT v.price, v.country, m.continent
      FROM valid_with_country v
      LEFT JOIN (SELECT country_name AS country, min(continent_name) AS continent FROM country_ids GROUP BY 1) m
        ON v.country = m.country)
GROUP BY ROLLUP (continent, country)
