-- Cap-change return minus the main index return, and its running sum per sector.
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
    WHERE c.trade_date >= DATE '2023-01-03'),
days AS (
    SELECT bk_code, trade_date, sum(cap_h) AS mv_h FROM mc GROUP BY bk_code, trade_date),
lagged AS (
    SELECT *, row_number() OVER w AS rownum, lag(mv_h) OVER w AS prev_h, lag(trade_date) OVER w AS prev_date
    FROM days WINDOW w AS (PARTITION BY bk_code ORDER BY trade_date))
, d AS (
    SELECT l.bk_code, l.trade_date, CAST(CAST(CASE WHEN (prev_h) <> 0 THEN sign((mv_h - prev_h) * 10000) * sign(prev_h) * ((2 * abs((mv_h - prev_h) * 10000) + abs(prev_h)) // (2 * abs(prev_h))) END AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS pct_chg
    FROM lagged l WHERE l.prev_date IS NOT NULL),
ix AS (
    SELECT trade_date, max(pct_chg) AS pct_chg FROM (
        SELECT CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, close, pct_chg, row_number() OVER (
            PARTITION BY upper(trim(ts_code, E' \t\n\r')), CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END ORDER BY close DESC, pct_chg DESC) AS rn
        FROM index_quotes WHERE upper(trim(ts_code, E' \t\n\r')) = '000001.SH')
    WHERE rn = 1 AND trade_date IS NOT NULL GROUP BY trade_date),
j AS (SELECT d.bk_code, d.trade_date, d.pct_chg, ix.pct_chg AS pct_chg_ix,
             CAST(d.pct_chg - ix.pct_chg AS DECIMAL(14, 4)) AS excess
      FROM d JOIN ix ON ix.trade_date = d.trade_date WHERE d.pct_chg IS NOT NULL)
SELECT bk_code, trade_date, pct_chg, pct_chg_ix, excess,
       CAST(sum(excess) OVER (PARTITION BY bk_code ORDER BY trade_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 4)) AS cum_excess
FROM j
