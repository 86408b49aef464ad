-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT CAST(floor(ip / 65536) AS BIGINT) AS prefix, count(*) AS purchases, sum(price) AS sales, count(DISTINCT ip) AS addresses
FROM valid_with_country WHERE ip IS NOT NULL AND country IS NULL GROUP BY 1
