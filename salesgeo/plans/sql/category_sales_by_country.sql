-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT country, category, sum(price) AS sales, count(*) AS purchases FROM valid_with_country GROUP BY country, category
