-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country, code_lookup_entries, code_entry_ranges, code_range_index
SELECT country, code, count(*) AS purchases, sum(price) AS sales
FROM (SELECT v.country, v.price, CASE WHEN v.code_key <= x.hi THEN x.code END AS code
      FROM valid_with_country v ASOF LEFT JOIN code_range_index x ON v.code_key >= x.lo)
GROUP BY country, code
