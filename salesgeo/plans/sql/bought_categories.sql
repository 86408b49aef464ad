-- with: split_lines, typed_lines, valid_lines
-- Every buyer address with the unified categories it bought.
SELECT DISTINCT ip, lower(trim(nfc_normalize(category))) AS category FROM valid_lines WHERE ip IS NOT NULL
