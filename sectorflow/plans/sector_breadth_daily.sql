-- Rising, falling and unchanged members per sector and day, and the member that rose most.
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
r AS (SELECT l.bk_code, q.* FROM listed l JOIN quotes q USING (ts_code) WHERE pct_chg IS NOT NULL),
lead AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY bk_code, trade_date ORDER BY pct_chg DESC, ts_code) = 1)
SELECT bk_code, trade_date, CAST(count(*) FILTER (r.pct_chg > 0) AS INTEGER) AS n_up, CAST(count(*) FILTER (r.pct_chg < 0) AS INTEGER) AS n_down,
       CAST(count(*) FILTER (r.pct_chg = 0) AS INTEGER) AS n_flat, any_value(lead.ts_code) AS leader, any_value(lead.pct_chg) AS leader_pct_chg
FROM r JOIN lead USING (bk_code, trade_date) GROUP BY bk_code, trade_date
