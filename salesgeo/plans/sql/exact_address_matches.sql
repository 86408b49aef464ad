-- with: split_lines, typed_lines, valid_lines
SELECT v.file_path, v.line_no, v.ipaddr, v.price, p.country_name
FROM valid_lines v
JOIN (SELECT b.network, coalesce(c.country_name, '') AS country_name
      FROM network_blocks b JOIN country_names c ON b.geoname_id = c.geoname_id) p ON v.ipaddr = p.network
