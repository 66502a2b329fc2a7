-- Daily sector caps and changes using the membership snapshot in force on each day.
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
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, trim(stock_code, E' \t\n\r') AS stock_code, update_date
    FROM members WHERE update_date IS NOT NULL),
snaps AS (SELECT bk_code, update_date, min(bk_name) AS bk_name FROM m GROUP BY bk_code, update_date),
pp AS (SELECT DISTINCT bk_code, update_date, stock_code FROM m),
lst AS (SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code FROM listings),
d AS (SELECT DISTINCT trade_date FROM caps WHERE trade_date >= DATE '2023-01-03'),
inforce AS (
    SELECT s.bk_code, d.trade_date, max(s.update_date) AS snap
    FROM snaps s JOIN d ON s.update_date <= d.trade_date GROUP BY s.bk_code, d.trade_date),
mc AS (
    SELECT i.bk_code, i.snap, c.trade_date, CAST(round(c.total_mv * 0.01) AS HUGEINT) AS cap_h
    FROM inforce i JOIN pp ON pp.bk_code = i.bk_code AND pp.update_date = i.snap
    JOIN lst l ON substr(l.ts_code, 1, 6) = pp.stock_code
    JOIN caps c ON c.ts_code = l.ts_code AND c.trade_date = i.trade_date),
days AS (SELECT bk_code, snap, trade_date, sum(cap_h) AS mv_h FROM mc GROUP BY bk_code, snap, trade_date),
lagged AS (
    SELECT *, row_number() OVER w AS rownum, lag(mv_h) OVER w AS prev_h, lag(trade_date) OVER w AS prev_date
    FROM days WINDOW w AS (PARTITION BY bk_code ORDER BY trade_date))
SELECT l.bk_code, s.bk_name, l.trade_date, CAST(CAST(l.mv_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS total_mv, CAST(CAST(CASE WHEN (prev_h) <> 0 THEN sign((mv_h - prev_h) * 10000) * sign(prev_h) * ((2 * abs((mv_h - prev_h) * 10000) + abs(prev_h)) // (2 * abs(prev_h))) END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS pct_chg
FROM lagged l JOIN snaps s ON s.bk_code = l.bk_code AND s.update_date = l.snap
WHERE l.prev_date IS NOT NULL
