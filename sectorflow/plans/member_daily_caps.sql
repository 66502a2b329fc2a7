-- Each listed member security's daily cap in 100 million yuan, from 2023-01-03.
WITH caps_raw AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, total_mv, ingested_at
    FROM stock_caps),
caps AS (
    SELECT ts_code, trade_date, total_mv, ingested_at, n_deliveries FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date
                                     ORDER BY ingested_at DESC, total_mv DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY ts_code, trade_date) AS n_deliveries
        FROM caps_raw WHERE trade_date IS NOT NULL) WHERE rn = 1),
m AS (
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, bk_type, trim(stock_code, E' \t\n\r') AS stock_code,
           stock_name, update_date
    FROM members),
snap AS (SELECT bk_code, max(update_date) AS d FROM m WHERE update_date IS NOT NULL GROUP BY bk_code),
cur AS (SELECT m.* FROM m JOIN snap ON m.bk_code = snap.bk_code AND m.update_date = snap.d),
pairs AS (SELECT bk_code, stock_code, min(stock_name) AS stock_name FROM cur GROUP BY bk_code, stock_code),
names AS (SELECT bk_code, min(bk_name) AS bk_name FROM cur GROUP BY bk_code),
lst AS (SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code FROM listings),
listed AS (
    SELECT p.bk_code, nm.bk_name, l.ts_code, p.stock_name
    FROM pairs p JOIN lst l ON substr(l.ts_code, 1, 6) = p.stock_code
    JOIN names nm ON nm.bk_code = p.bk_code),
mc AS (
    SELECT l.bk_code, l.bk_name, l.ts_code, l.stock_name, c.trade_date,
           CAST(round(c.total_mv * 0.01) AS HUGEINT) AS cap_h
    FROM listed l JOIN caps c ON c.ts_code = l.ts_code
    WHERE c.trade_date >= DATE '2023-01-03')
SELECT bk_code, ts_code, trade_date, CAST(CAST(cap_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS total_mv FROM mc
