-- with: block_ranges
SELECT network, geoname_id, lo, hi FROM block_ranges
