-- with: split_lines, typed_lines, valid_lines, bought_categories
SELECT category_a, category_b, x.n AS buyers_a, y.n AS buyers_b, buyers_both,
       buyers_both::DOUBLE * (SELECT count(DISTINCT ip) FROM bought_categories) / (x.n::DOUBLE * y.n) AS lift
FROM (SELECT a.category AS category_a, b.category AS category_b, count(*) AS buyers_both
      FROM bought_categories a JOIN bought_categories b ON a.ip = b.ip AND a.category < b.category GROUP BY ALL)
JOIN (SELECT category, count(*) AS n FROM bought_categories GROUP BY category) x ON x.category = category_a
JOIN (SELECT category, count(*) AS n FROM bought_categories GROUP BY category) y ON y.category = category_b
