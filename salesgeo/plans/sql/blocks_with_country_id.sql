SELECT network, gid AS geoname_id FROM (SELECT network, CASE WHEN regexp_full_match(geoname_id, '[+-]?[0-9]+') THEN nullif(TRY_CAST(geoname_id AS BIGINT), -1) END AS gid FROM network_blocks) WHERE gid IS NOT NULL
