-- with: split_lines, typed_lines, valid_lines, exact_address_matches
SELECT country_name AS country, sum(price) AS sales FROM exact_address_matches GROUP BY country_name
