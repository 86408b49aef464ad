-- with: split_lines, typed_lines
-- Typed lines with a valid id and price.
SELECT * FROM typed_lines WHERE id IS NOT NULL AND price IS NOT NULL
