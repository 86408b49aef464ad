-- with: split_lines, typed_lines, valid_lines, top_products_with_counts
SELECT category, product_name FROM top_products_with_counts
