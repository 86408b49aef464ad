-- with: split_lines, typed_lines, valid_lines
SELECT variant, normalized, quantity FROM (
  SELECT category AS variant, lower(trim(nfc_normalize(category))) AS normalized, count(*) AS quantity
  FROM valid_lines GROUP BY category
) QUALIFY count(*) OVER (PARTITION BY normalized) >= 2
