-- Clean caps: one row per security and day, latest delivery, with its delivery count.
WITH caps_raw AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, total_mv, ingested_at
    FROM stock_caps),
ok AS (SELECT * FROM caps_raw WHERE trade_date IS NOT NULL
       AND regexp_full_match(ts_code, '[0-9]{6}\.(SH|SZ|BJ)'))
SELECT ts_code, trade_date, total_mv, ingested_at, CAST(n AS INTEGER) AS n_deliveries FROM (
    SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date
                                 ORDER BY ingested_at DESC, total_mv DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY ts_code, trade_date) AS n
    FROM ok) WHERE rn = 1
