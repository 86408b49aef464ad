-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT country, category, quantity, rank FROM (
  SELECT country, category, count(*) AS quantity,
         row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, category ASC) AS rank
  FROM valid_with_country GROUP BY country, category
) WHERE rank <= 5
