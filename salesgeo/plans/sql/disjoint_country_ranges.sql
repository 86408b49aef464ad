-- with: block_ranges, country_ids, block_country_ranges, country_range_index
SELECT lo, hi, label FROM country_range_index
