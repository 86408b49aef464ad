-- with: block_ranges, country_ids, block_country_ranges, country_range_index
SELECT label, count(*) AS ranges, CAST(sum(hi - lo + 1) AS BIGINT) AS addresses FROM country_range_index GROUP BY label
