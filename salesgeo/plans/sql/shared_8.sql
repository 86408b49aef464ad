-- with: split_lines, typed_lines, valid_lines, clean_lines, shared_24, shared_16
-- Networks of 8 bits with at least 20 buyers outside those.
SELECT ip >> 24 AS net FROM clean_lines
WHERE ip BETWEEN 0 AND 4294967295 AND ip >> 8 NOT IN (SELECT net FROM shared_24) AND ip >> 16 NOT IN (SELECT net FROM shared_16)
GROUP BY ip >> 24 HAVING count(DISTINCT ip) >= 20
