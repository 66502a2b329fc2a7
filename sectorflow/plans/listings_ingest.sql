-- Clean security list with stock code and exchange split out.
SELECT ts_code, substr(ts_code, 1, 6) AS stock_code, substr(ts_code, 8, 2) AS exchange,
       trim(name, E' \t\n\r') AS name, CASE WHEN regexp_full_match(list_date, '[0-9]{8}') THEN try_strptime(list_date, '%Y%m%d')::DATE END AS list_date, CASE WHEN regexp_full_match(delist_date, '[0-9]{8}') THEN try_strptime(delist_date, '%Y%m%d')::DATE END AS delist_date
FROM (SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, name, list_date, delist_date FROM listings)
WHERE regexp_full_match(ts_code, '[0-9]{6}\.(SH|SZ|BJ)')
