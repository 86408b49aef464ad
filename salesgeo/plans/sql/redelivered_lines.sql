SELECT line, count(DISTINCT file_path) AS files, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM purchase_lines WHERE line <> '' GROUP BY line HAVING count(DISTINCT file_path) >= 2
