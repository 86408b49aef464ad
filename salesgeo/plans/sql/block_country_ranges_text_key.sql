SELECT b.geoname_id, b.network, coalesce(c.country_name, '') AS country_name
FROM network_blocks b JOIN country_names c ON b.geoname_id = c.geoname_id
