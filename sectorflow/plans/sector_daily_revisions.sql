-- Sector days whose cap or change differs from what the caps delivered within a day of the day's start (UTC) gave.
WITH caps_raw AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, total_mv, ingested_at
    FROM stock_caps),
final_caps AS (
    SELECT ts_code, trade_date, CAST(round(total_mv * 0.01) AS HUGEINT) AS cap_h FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY ingested_at DESC, total_mv DESC NULLS LAST) AS rn
        FROM caps_raw WHERE trade_date >= DATE '2023-01-03') WHERE rn = 1),
first_caps AS (
    SELECT ts_code, trade_date, CAST(round(total_mv * 0.01) AS HUGEINT) AS cap_h FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY ingested_at DESC, total_mv DESC NULLS LAST) AS rn
        FROM caps_raw WHERE trade_date >= DATE '2023-01-03' AND epoch_us(ingested_at) < epoch_us((trade_date + INTERVAL 1 DAY)::TIMESTAMP)) WHERE rn = 1),
caps AS (SELECT *, 'final' AS version FROM final_caps UNION ALL SELECT *, 'first' FROM first_caps),
m AS (
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, trim(stock_code, E' \t\n\r') AS stock_code, update_date
    FROM members),
snap AS (SELECT bk_code, max(update_date) AS d FROM m WHERE update_date IS NOT NULL GROUP BY bk_code),
cur AS (SELECT m.* FROM m JOIN snap ON m.bk_code = snap.bk_code AND m.update_date = snap.d),
names AS (SELECT bk_code, min(bk_name) AS bk_name FROM cur GROUP BY bk_code),
lst AS (SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code FROM listings),
listed AS (
    SELECT DISTINCT p.bk_code, l.ts_code FROM cur p JOIN lst l ON substr(l.ts_code, 1, 6) = p.stock_code),
days AS (
    SELECT version, bk_code, trade_date, sum(cap_h) AS mv_h FROM listed JOIN caps USING (ts_code) GROUP BY ALL),
lagged AS (
    SELECT *, lag(mv_h) OVER w AS prev_h, lag(trade_date) OVER w AS prev_date
    FROM days WINDOW w AS (PARTITION BY version, bk_code ORDER BY trade_date)),
daily AS (SELECT version, bk_code, trade_date, mv_h, CASE WHEN prev_h <> 0 THEN sign((mv_h - prev_h) * 10000) * sign(prev_h) * ((2 * abs((mv_h - prev_h) * 10000) + abs(prev_h)) // (2 * abs(prev_h))) END AS pct_h FROM lagged WHERE prev_date IS NOT NULL)
SELECT f.bk_code, f.trade_date, CAST(CAST(o.mv_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS first_mv, CAST(CAST(f.mv_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS total_mv,
       CAST(CAST(o.pct_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS first_pct, CAST(CAST(f.pct_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS pct_chg
FROM (SELECT * FROM daily WHERE version = 'final') f
LEFT JOIN (SELECT * FROM daily WHERE version = 'first') o ON o.bk_code = f.bk_code AND o.trade_date = f.trade_date
WHERE o.bk_code IS NULL OR f.mv_h IS DISTINCT FROM o.mv_h OR f.pct_h IS DISTINCT FROM o.pct_h
