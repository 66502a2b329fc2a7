-- Sector cap changes since the previous observed day, split by cause.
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
days AS (
    SELECT bk_code, trade_date, lag(trade_date) OVER (PARTITION BY bk_code ORDER BY trade_date) AS last_date
    FROM (SELECT DISTINCT bk_code, trade_date FROM mc)),
both_days AS (
    SELECT d.bk_code, d.trade_date, d.last_date, l.ts_code, a.cap_h AS now_h, b.cap_h AS last_h, coalesce(q.pct_chg, 0) AS pct_chg
    FROM days d JOIN listed l USING (bk_code)
    LEFT JOIN caps a ON a.ts_code = l.ts_code AND a.trade_date = d.trade_date
    LEFT JOIN caps b ON b.ts_code = l.ts_code AND b.trade_date = d.last_date
    LEFT JOIN quotes q ON q.ts_code = l.ts_code AND q.trade_date = d.trade_date AND regexp_full_match(q.ts_code, '[0-9]{6}\.(SH|SZ|BJ)')
    WHERE d.last_date IS NOT NULL),
-- Whole numbers: caps in hundredths, moves in ten-thousandths of a percent, so price is in units of 1e-8.
sums AS (
    SELECT bk_code, trade_date, last_date, CAST(sum(coalesce(now_h, 0)) - sum(coalesce(last_h, 0)) AS DECIMAL(38, 0)) AS change_h,
           CAST(sum(CASE WHEN last_h IS NULL THEN coalesce(now_h, 0) ELSE 0 END) AS DECIMAL(38, 0)) AS in_h,
           CAST(sum(CASE WHEN now_h IS NULL THEN coalesce(last_h, 0) ELSE 0 END) AS DECIMAL(38, 0)) AS out_h,
           CAST(sum(CASE WHEN now_h IS NOT NULL AND last_h IS NOT NULL THEN last_h * CAST(pct_chg * 10000 AS HUGEINT) ELSE 0 END) AS DECIMAL(38, 0)) AS price_8
    FROM both_days GROUP BY ALL)
SELECT bk_code, trade_date, last_date, CAST(change_h * 0.01 AS DECIMAL(18, 2)) AS mv_change, CAST(in_h * 0.01 AS DECIMAL(18, 2)) AS mv_in,
       CAST(out_h * 0.01 AS DECIMAL(18, 2)) AS mv_out, CAST(CAST(price_8 AS DECIMAL(28, 0)) * 0.00000001 AS DECIMAL(28, 8)) AS price,
       CAST(CAST((change_h - in_h + out_h) * 1000000 - price_8 AS DECIMAL(28, 0)) * 0.00000001 AS DECIMAL(28, 8)) AS other
FROM sums
