-- with: block_ranges, country_ids
SELECT b.lo, b.hi, c.country_name FROM block_ranges b JOIN country_ids c ON b.gid = c.gid
