-- Usable lookup-file entries: skip the header and lines under six ',' fields; trim low characters.
SELECT line_no,
       regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS network,
       regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS code
FROM (SELECT line_no, string_split(regexp_replace(line, ',+\z', ''), ',') AS p FROM code_lookup_lines WHERE line_no <> 1)
WHERE len(p) >= 6
