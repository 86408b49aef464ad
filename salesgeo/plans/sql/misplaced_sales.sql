-- with: split_lines, typed_lines, valid_lines, block_ranges, country_ids, block_country_ranges, country_range_index, valid_with_country
SELECT reported, containing, sum(n)::BIGINT AS purchases, sum(s) AS sales
FROM (
  SELECT a.ip, a.reported, a.n, a.s, arg_max(b.country_name, (-b.size, b.country_name)) AS containing
  FROM (SELECT ip, country AS reported, count(*) AS n, sum(price) AS s FROM valid_with_country
        WHERE ip IS NOT NULL AND isfinite(price) GROUP BY ALL) a
  LEFT JOIN (SELECT base, size, country_name FROM block_ranges JOIN country_ids USING (gid)) b
    ON a.ip BETWEEN b.base AND b.base + b.size - 1
  GROUP BY ALL
)
WHERE reported IS DISTINCT FROM containing GROUP BY ALL
