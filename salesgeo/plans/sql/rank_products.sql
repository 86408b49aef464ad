-- with: split_lines, typed_lines, valid_lines, count_by_product
SELECT category, product_name, count,
       row_number() OVER (PARTITION BY category ORDER BY count DESC, product_name ASC) AS rank
FROM count_by_product
