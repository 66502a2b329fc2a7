-- Each stored sector's last stored day and row count.
SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, max(CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END) AS last_date, count(*) AS n_rows
FROM sector_series GROUP BY 1
