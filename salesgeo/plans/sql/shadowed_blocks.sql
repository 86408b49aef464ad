-- with: block_ranges, country_ids, block_country_ranges, country_range_index
SELECT d.lo, d.hi, d.label,
       CASE WHEN d.hi = w.hi AND d.label = w.label THEN 'clipped' ELSE 'dropped' END AS status,
       CASE WHEN d.hi = w.hi AND d.label = w.label THEN x.hi END AS new_hi
FROM (SELECT DISTINCT lo, hi, country_name AS label FROM block_country_ranges) d
JOIN (SELECT lo, hi, label FROM (SELECT DISTINCT lo, hi, country_name AS label FROM block_country_ranges)
      QUALIFY row_number() OVER (PARTITION BY lo ORDER BY hi DESC, label DESC) = 1) w ON w.lo = d.lo
JOIN country_range_index x ON x.lo = d.lo
WHERE NOT (d.hi = w.hi AND d.label = w.label) OR x.hi < d.hi
