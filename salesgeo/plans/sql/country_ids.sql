-- Countries with the id read as an integer and NULL names read as ''.
SELECT CASE WHEN regexp_full_match(geoname_id, '[+-]?[0-9]+') THEN nullif(TRY_CAST(geoname_id AS BIGINT), -1) END AS gid, geoname_id, coalesce(country_name, '') AS country_name, continent_name
FROM country_names
