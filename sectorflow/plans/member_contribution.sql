-- Each quoted member's weight times its return, days after 2023-01-02.
WITH caps_raw AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, total_mv, ingested_at
    FROM stock_caps),
caps AS (
    SELECT ts_code, trade_date, CAST(round(total_mv * 0.01) AS HUGEINT) AS cap_h FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY ingested_at DESC, total_mv DESC NULLS LAST) AS rn
        FROM caps_raw WHERE trade_date >= DATE '2023-01-03') WHERE rn = 1),
quotes_raw AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, close, pct_chg, ingested_at
    FROM stock_quotes),
quotes AS (
    SELECT ts_code, trade_date, pct_chg FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date
                                     ORDER BY ingested_at DESC, close DESC NULLS LAST, pct_chg DESC NULLS LAST) AS rn
        FROM quotes_raw WHERE trade_date IS NOT NULL) WHERE rn = 1),
m AS (
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, bk_type, trim(stock_code, E' \t\n\r') AS stock_code, update_date
    FROM members),
snap AS (SELECT bk_code, max(update_date) AS d FROM m WHERE update_date IS NOT NULL GROUP BY bk_code),
cur AS (SELECT m.* FROM m JOIN snap ON m.bk_code = snap.bk_code AND m.update_date = snap.d),
lst AS (SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code FROM listings),
listed AS (SELECT DISTINCT p.bk_code, l.ts_code FROM cur p JOIN lst l ON substr(l.ts_code, 1, 6) = p.stock_code),
mc AS (SELECT bk_code, ts_code, trade_date, cap_h FROM listed JOIN caps USING (ts_code)),
tot AS (SELECT bk_code, trade_date, sum(cap_h) AS bk_h FROM mc GROUP BY bk_code, trade_date),
w AS (
    SELECT mc.*, CAST(CAST(CASE WHEN bk_h <> 0 THEN sign(cap_h * 1000) * sign(bk_h) * ((2 * abs(cap_h * 1000) + abs(bk_h)) // (2 * abs(bk_h))) END AS DECIMAL(38, 0)) * 0.001 AS DECIMAL(9, 3)) AS weight
    FROM mc JOIN tot USING (bk_code, trade_date))
SELECT bk_code, ts_code, trade_date, weight, pct_chg, CAST(weight * pct_chg AS DECIMAL(21, 7)) AS contribution
FROM w JOIN quotes USING (ts_code, trade_date)
