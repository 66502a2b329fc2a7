-- Six-digit codes matching more than one listed security.
SELECT substr(ts_code, 1, 6) AS stock_code, CAST(count(DISTINCT ts_code) AS INTEGER) AS n_listings,
       list_sort(list(DISTINCT ts_code)) AS ts_codes
FROM (SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code FROM listings)
GROUP BY 1 HAVING count(DISTINCT ts_code) > 1
