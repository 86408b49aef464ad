-- with: split_lines, typed_lines, valid_lines, code_lookup_entries, code_entry_ranges, code_range_index
SELECT code, sum(price) AS sales, count(*) AS purchases
FROM (SELECT v.price, CASE WHEN v.code_key <= x.hi THEN x.code END AS code
      FROM valid_lines v ASOF LEFT JOIN code_range_index x ON v.code_key >= x.lo)
GROUP BY code
