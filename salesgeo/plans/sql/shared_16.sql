-- with: split_lines, typed_lines, valid_lines, clean_lines, shared_24
-- Networks of 16 bits with at least 20 buyers outside those.
SELECT ip >> 16 AS net FROM clean_lines
WHERE ip BETWEEN 0 AND 4294967295 AND ip >> 8 NOT IN (SELECT net FROM shared_24) GROUP BY ip >> 16 HAVING count(DISTINCT ip) >= 20
