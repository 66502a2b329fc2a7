-- Traded amount per sector and day in 100 million yuan, its share of the market's, and the amount-weighted return.
WITH m AS (
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, trim(stock_code, E' \t\n\r') AS stock_code, update_date
    FROM members),
snap AS (SELECT bk_code, max(update_date) AS d FROM m WHERE update_date IS NOT NULL GROUP BY bk_code),
cur AS (SELECT m.* FROM m JOIN snap ON m.bk_code = snap.bk_code AND m.update_date = snap.d),
names AS (SELECT bk_code, min(bk_name) AS bk_name FROM cur GROUP BY bk_code),
lst AS (SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code FROM listings),
listed AS (
    SELECT DISTINCT p.bk_code, l.ts_code FROM cur p JOIN lst l ON substr(l.ts_code, 1, 6) = p.stock_code),
quotes_raw AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, close, pct_chg, ingested_at
    FROM stock_quotes),
quotes AS (
    SELECT ts_code, trade_date, pct_chg FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY ingested_at DESC, close DESC NULLS LAST, pct_chg DESC NULLS LAST) AS rn
        FROM quotes_raw WHERE trade_date >= DATE '2023-01-03') WHERE rn = 1),
turnover_raw AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, amount, ingested_at
    FROM stock_turnover),
turnover AS (
    SELECT ts_code, trade_date, CAST(amount * 1000 AS HUGEINT) AS yuan FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY ingested_at DESC, amount DESC NULLS LAST) AS rn
        FROM turnover_raw WHERE trade_date >= DATE '2023-01-03') WHERE rn = 1),
market AS (SELECT trade_date, sum(yuan) AS yuan FROM turnover WHERE ts_code IN (SELECT ts_code FROM lst) GROUP BY trade_date),
days AS (
    SELECT l.bk_code, t.trade_date, sum(t.yuan) AS yuan, sum(CASE WHEN q.pct_chg IS NOT NULL THEN t.yuan END) AS quoted,
           sum(t.yuan * CAST(q.pct_chg * 10000 AS HUGEINT)) AS moved
    FROM listed l JOIN turnover t USING (ts_code) LEFT JOIN quotes q ON q.ts_code = t.ts_code AND q.trade_date = t.trade_date
    GROUP BY l.bk_code, t.trade_date)
SELECT bk_code, d.trade_date, CAST(CAST((d.yuan + 500000) // 1000000 AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS amount,
       d.yuan::DOUBLE / nullif(k.yuan, 0)::DOUBLE AS share, moved::DOUBLE / nullif(quoted, 0)::DOUBLE / 10000 AS pct_chg_tw
FROM days d LEFT JOIN market k ON k.trade_date = d.trade_date
