-- with: split_lines, typed_lines, valid_lines, clean_lines
-- Networks of 24 bits with at least 20 buyers.
SELECT ip >> 8 AS net FROM clean_lines WHERE ip BETWEEN 0 AND 4294967295 GROUP BY ip >> 8 HAVING count(DISTINCT ip) >= 20
