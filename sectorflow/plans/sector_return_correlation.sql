-- Correlation of the daily returns of every pair of sectors over the year up to 2024-12-31.
WITH caps_raw AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, total_mv, ingested_at
    FROM stock_caps),
caps AS (
    SELECT ts_code, trade_date, CAST(round(total_mv * 0.01) AS HUGEINT) AS cap_h FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY ingested_at DESC, total_mv DESC NULLS LAST) AS rn
        FROM caps_raw WHERE trade_date >= DATE '2023-01-03') WHERE rn = 1),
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
    SELECT bk_code, trade_date, sum(cap_h) AS mv_h FROM listed JOIN caps USING (ts_code) GROUP BY bk_code, trade_date),
lagged AS (
    SELECT *, lag(mv_h) OVER w AS prev_h, lag(trade_date) OVER w AS prev_date
    FROM days WINDOW w AS (PARTITION BY bk_code ORDER BY trade_date)),
daily AS (
    SELECT bk_code, trade_date, mv_h, CASE WHEN prev_h <> 0 THEN sign((mv_h - prev_h) * 10000) * sign(prev_h) * ((2 * abs((mv_h - prev_h) * 10000) + abs(prev_h)) // (2 * abs(prev_h))) END AS pct_h
    FROM lagged WHERE prev_date IS NOT NULL),
r AS (SELECT bk_code, trade_date, pct_h::DOUBLE AS x FROM daily
      WHERE pct_h IS NOT NULL AND trade_date > DATE '2023-12-31' AND trade_date <= DATE '2024-12-31')
SELECT a.bk_code AS bk_a, b.bk_code AS bk_b, CAST(count(*) AS INTEGER) AS n_days,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS corr
FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.bk_code < b.bk_code
GROUP BY a.bk_code, b.bk_code HAVING count(*) >= 2
