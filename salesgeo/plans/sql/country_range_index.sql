-- with: block_ranges, country_ids, block_country_ranges
-- One range per start (widest, then greatest name), clipped below the next start.
SELECT lo, least(hi, lead(lo) OVER (ORDER BY lo) - 1) AS hi, label
FROM (
  SELECT lo, hi, label FROM (SELECT DISTINCT lo, hi, country_name AS label FROM block_country_ranges)
  QUALIFY row_number() OVER (PARTITION BY lo ORDER BY hi DESC, label DESC) = 1
)
