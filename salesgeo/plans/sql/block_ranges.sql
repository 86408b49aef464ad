-- Every network block with its integer country id and first and last host keys.
SELECT network, geoname_id, gid, base, size,
       CASE WHEN NOT ok THEN error('invalid CIDR network text: ' || coalesce(network, 'NULL'))
            WHEN pfx >= 31 THEN 0 ELSE base + 1 END AS lo,
       CASE WHEN NOT ok THEN error('invalid CIDR network text: ' || coalesce(network, 'NULL'))
            WHEN pfx >= 31 THEN 0 ELSE base + size - 2 END AS hi
FROM (
  SELECT *, addr - addr % size AS base
  FROM (
    SELECT *, o1 * 16777216 + o2 * 65536 + o3 * 256 + o4 AS addr,
           CAST(pow(2, 32 - least(pfx, 32)) AS BIGINT) AS size,
           coalesce(o1 IS NOT NULL AND pfx <= 32, false) AS ok
    FROM (
      SELECT *,
        TRY_CAST(regexp_extract(network, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,3})$', 1) AS BIGINT) AS o1,
        TRY_CAST(regexp_extract(network, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,3})$', 2) AS BIGINT) AS o2,
        TRY_CAST(regexp_extract(network, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,3})$', 3) AS BIGINT) AS o3,
        TRY_CAST(regexp_extract(network, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,3})$', 4) AS BIGINT) AS o4,
        TRY_CAST(regexp_extract(network, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,3})$', 5) AS BIGINT) AS pfx
      FROM (SELECT network, geoname_id, CASE WHEN regexp_full_match(geoname_id, '[+-]?[0-9]+') THEN nullif(TRY_CAST(geoname_id AS BIGINT), -1) END AS gid FROM network_blocks)
    )
  )
)
