-- Sector index chained over the caps of members that have one on the sector's day and on its previous day.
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
snapshots AS (
    SELECT bk_code, update_date, lead(update_date) OVER (PARTITION BY bk_code ORDER BY update_date) AS next_date
    FROM (SELECT DISTINCT bk_code, update_date FROM m WHERE update_date IS NOT NULL)),
lst AS (SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code FROM listings),
member_days AS (
    SELECT DISTINCT m.bk_code, c.ts_code, c.trade_date, c.cap_h
    FROM m JOIN snapshots s ON m.bk_code = s.bk_code AND m.update_date = s.update_date
    JOIN lst l ON substr(l.ts_code, 1, 6) = m.stock_code
    JOIN caps c ON c.ts_code = l.ts_code AND c.trade_date >= s.update_date AND (s.next_date IS NULL OR c.trade_date < s.next_date)
    WHERE c.cap_h > 0),
sector_days AS (
    SELECT bk_code, trade_date, lag(trade_date) OVER (PARTITION BY bk_code ORDER BY trade_date) AS last_date
    FROM (SELECT DISTINCT bk_code, trade_date FROM member_days)),
ratios AS (
    SELECT d.bk_code, d.trade_date, count(b.cap_h) AS n, sum(CASE WHEN b.cap_h IS NOT NULL THEN md.cap_h END) AS a, sum(b.cap_h) AS b
    FROM sector_days d JOIN member_days md ON md.bk_code = d.bk_code AND md.trade_date = d.trade_date
    LEFT JOIN caps b ON b.ts_code = md.ts_code AND b.trade_date = d.last_date AND b.cap_h > 0
        AND md.cap_h <= 10 * b.cap_h AND b.cap_h <= 10 * md.cap_h
    GROUP BY d.bk_code, d.trade_date),
levels AS (
    SELECT bk_code, trade_date, n, 1000 * product(coalesce(a::DOUBLE / b::DOUBLE, 1)) OVER (PARTITION BY bk_code ORDER BY trade_date) AS level
    FROM ratios)
SELECT bk_code, trade_date, CAST(n AS INTEGER) AS n_matched, level FROM levels
