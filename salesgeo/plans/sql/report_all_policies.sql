-- with: split_lines, typed_lines
SELECT category, CAST(sum(u) AS BIGINT) AS unvalidated, CAST(sum(v) AS BIGINT) AS valid, CAST(sum(g) AS BIGINT) AS geo_valid
FROM (
  SELECT p[2] AS category, 1 AS u, 0 AS v, 0 AS g FROM split_lines WHERE n_fields >= 2
  UNION ALL SELECT category, 0, 1, 0 FROM typed_lines WHERE id IS NOT NULL AND price IS NOT NULL
  UNION ALL SELECT category, 0, 0, 1 FROM typed_lines WHERE price IS NOT NULL AND ip IS NOT NULL
) GROUP BY category
