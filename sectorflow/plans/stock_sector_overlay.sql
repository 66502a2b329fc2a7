-- Member stock close beside its sector's stored cap over the year to 2024-12-31.
WITH quotes_raw AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, close, pct_chg, ingested_at
    FROM stock_quotes),
quotes AS (
    SELECT ts_code, trade_date, close, pct_chg, ingested_at, n_deliveries FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date
                                     ORDER BY ingested_at DESC, close DESC NULLS LAST,
                                              pct_chg DESC NULLS LAST) AS rn,
               count(*) OVER (PARTITION BY ts_code, trade_date) AS n_deliveries
        FROM quotes_raw WHERE trade_date IS NOT NULL) WHERE rn = 1),
m AS (
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, bk_type, trim(stock_code, E' \t\n\r') AS stock_code,
           stock_name, update_date
    FROM members),
snap AS (SELECT bk_code, max(update_date) AS d FROM m WHERE update_date IS NOT NULL GROUP BY bk_code),
cur AS (SELECT m.* FROM m JOIN snap ON m.bk_code = snap.bk_code AND m.update_date = snap.d),
pairs AS (SELECT bk_code, stock_code, min(stock_name) AS stock_name FROM cur GROUP BY bk_code, stock_code),
names AS (SELECT bk_code, min(bk_name) AS bk_name FROM cur GROUP BY bk_code),
s AS (SELECT DISTINCT upper(trim(bk_code, E' \t\n\r')) AS bk_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, total_mv FROM sector_series),
pp AS (SELECT DISTINCT bk_code, stock_code FROM cur),
r AS (SELECT q.ts_code, pp.bk_code, q.trade_date, q.close, s.total_mv
      FROM quotes q JOIN pp ON pp.stock_code = substr(q.ts_code, 1, length(q.ts_code) - 3)
      JOIN s ON s.bk_code = pp.bk_code AND s.trade_date = q.trade_date
      WHERE q.trade_date > DATE '2023-12-31')
SELECT ts_code, bk_code, CAST(row_number() OVER (PARTITION BY ts_code, bk_code ORDER BY trade_date) - 1 AS INTEGER) AS pos,
       trade_date, close, total_mv FROM r
