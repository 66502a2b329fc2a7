-- Stored days that differ from the rebuilt series, within each sector's stored span.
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
    WHERE c.trade_date >= DATE '0001-01-01'),
days AS (
    SELECT bk_code, trade_date, sum(cap_h) AS mv_h FROM mc GROUP BY bk_code, trade_date),
lagged AS (
    SELECT *, row_number() OVER w AS rownum, lag(mv_h) OVER w AS prev_h, lag(trade_date) OVER w AS prev_date
    FROM days WINDOW w AS (PARTITION BY bk_code ORDER BY trade_date)),
right_rows AS (
    SELECT l.bk_code, nm.bk_name, l.trade_date, CAST(CAST(l.mv_h AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS total_mv, CAST(CAST(CASE WHEN (prev_h) <> 0 THEN sign((mv_h - prev_h) * 10000) * sign(prev_h) * ((2 * abs((mv_h - prev_h) * 10000) + abs(prev_h)) // (2 * abs(prev_h))) END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS pct_chg
    FROM lagged l JOIN names nm ON nm.bk_code = l.bk_code
    WHERE l.prev_date IS NOT NULL),
stored AS (
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date,
           max(bk_name) AS old_name, max(total_mv) AS old_mv, max(pct_chg) AS old_pct, count(*) AS n
    FROM sector_series GROUP BY 1, 2 HAVING trade_date IS NOT NULL),
span AS (SELECT bk_code, min(trade_date) AS lo, max(trade_date) AS hi FROM stored GROUP BY bk_code),
due AS (SELECT r.* FROM right_rows r JOIN span s ON s.bk_code = r.bk_code AND r.trade_date BETWEEN s.lo AND s.hi),
compared AS (
    SELECT coalesce(s.bk_code, r.bk_code) AS bk_code, coalesce(s.trade_date, r.trade_date) AS trade_date,
           CASE WHEN s.n IS NULL THEN 'added' WHEN r.bk_code IS NULL THEN 'removed'
                WHEN s.n > 1 OR r.bk_name IS DISTINCT FROM s.old_name
                     OR CAST(CAST(r.total_mv AS VARCHAR) AS FLOAT) IS DISTINCT FROM s.old_mv
                     OR CAST(CAST(r.pct_chg AS VARCHAR) AS FLOAT) IS DISTINCT FROM s.old_pct THEN 'changed' END AS action,
           r.bk_name, s.old_mv, r.total_mv, s.old_pct, r.pct_chg
    FROM stored s FULL JOIN due r ON r.bk_code = s.bk_code AND r.trade_date = s.trade_date)
SELECT * FROM compared WHERE action IS NOT NULL
