-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index
-- Valid lines resolved by an as-of join: greatest start at or below ip, if ip is within its end.
SELECT v.*, CASE WHEN v.ip <= x.hi THEN x.label END AS country
FROM valid_lines v ASOF LEFT JOIN country_range_index x ON v.ip >= x.lo
