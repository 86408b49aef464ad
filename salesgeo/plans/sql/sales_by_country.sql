-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT country AS countryName, sum(price) AS price FROM valid_with_country GROUP BY country
