-- Names each stock carried and when.
SELECT trim(stock_code, E' \t\n\r') AS stock_code, trim(stock_name, E' \t\n\r') AS stock_name,
       min(update_date) AS first_date, max(update_date) AS last_date,
       CAST(count(DISTINCT update_date) AS INTEGER) AS n_snapshots
FROM members WHERE update_date IS NOT NULL AND stock_name IS NOT NULL GROUP BY 1, 2
