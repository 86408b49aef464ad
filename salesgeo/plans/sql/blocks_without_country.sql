-- with: country_ids
SELECT b.network, b.geoname_id, CASE WHEN b.gid IS NULL THEN 'no_id' ELSE 'unknown_id' END AS reason
FROM (SELECT network, geoname_id, CASE WHEN regexp_full_match(geoname_id, '[+-]?[0-9]+') THEN nullif(TRY_CAST(geoname_id AS BIGINT), -1) END AS gid FROM network_blocks) b
WHERE b.gid IS NULL OR NOT EXISTS (SELECT 1 FROM country_ids c WHERE c.gid = b.gid)
