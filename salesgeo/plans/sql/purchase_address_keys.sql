-- with: split_lines, typed_lines
SELECT ipaddr AS address, any_value(ip) AS ip, count(*) AS rows FROM typed_lines GROUP BY ipaddr
