-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT country, category, product_name, count, rank FROM (
  SELECT country, category, name AS product_name, count(*) AS count,
         row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, category ASC, name ASC) AS rank
  FROM valid_with_country GROUP BY country, category, name
) WHERE rank <= 10
