-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT country, count(DISTINCT ip) AS buyers, count(*) AS purchases FROM valid_with_country WHERE ip IS NOT NULL GROUP BY country
