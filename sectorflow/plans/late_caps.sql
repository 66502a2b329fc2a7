-- Per trading day: raw cap rows, late rows and the longest delay in days.
WITH r AS (
    SELECT CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, CAST(timezone('UTC', ingested_at) AS DATE) AS arrived FROM stock_caps)
SELECT trade_date, count(*) AS n_rows, count(*) FILTER (WHERE arrived > trade_date) AS n_late,
       CAST(coalesce(max(CASE WHEN arrived > trade_date THEN arrived - trade_date END), 0) AS INTEGER) AS max_delay_days
FROM r WHERE trade_date IS NOT NULL GROUP BY trade_date
