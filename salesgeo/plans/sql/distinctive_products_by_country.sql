-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT country, category, product_name, purchases, c::DOUBLE * p / n AS expected, rank
FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY purchases::HUGEINT * n - c * p DESC, category, product_name) AS rank
  FROM (SELECT country, category, name AS product_name, count(*) AS purchases, sum(count(*)) OVER (PARTITION BY country) AS c,
               sum(count(*)) OVER (PARTITION BY category, name) AS p, sum(count(*)) OVER () AS n
        FROM valid_with_country GROUP BY country, category, name)
  WHERE purchases::HUGEINT * n > c * p
)
WHERE rank <= 10
