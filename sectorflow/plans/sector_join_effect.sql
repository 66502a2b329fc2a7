-- Returns over the main index from 20 days before to 20 days after stocks join a sector.
WITH quotes_raw AS (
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
firsts AS (SELECT bk_code, stock_code, min(update_date) AS joined FROM m GROUP BY ALL),
sectors AS (SELECT bk_code, min(update_date) AS began, min(bk_type) AS bk_type FROM m GROUP BY ALL),
ix AS (
    SELECT d, pct, row_number() OVER (ORDER BY d) AS pos
    FROM (SELECT DISTINCT strptime(trade_date, '%Y%m%d')::DATE AS d, pct_chg AS pct FROM index_quotes WHERE ts_code = '000001.SH')),
lst AS (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, min(CASE WHEN regexp_full_match(list_date, '[0-9]{8}') THEN try_strptime(list_date, '%Y%m%d')::DATE END) AS list_date
    FROM listings GROUP BY 1),
events AS (
    SELECT s.bk_type, f.bk_code, f.stock_code, (SELECT min(pos) FROM ix WHERE d >= f.joined) AS zero
    FROM firsts f JOIN sectors s USING (bk_code) WHERE f.joined > s.began),
windows AS (
    SELECT e.bk_type, l.ts_code, e.zero
    FROM events e JOIN ix a ON a.pos = e.zero - 20 JOIN ix b ON b.pos = e.zero + 20
    JOIN lst l ON substr(l.ts_code, 1, 6) = e.stock_code AND l.list_date < a.d),
means AS (
    SELECT w.bk_type, CAST(i.pos - w.zero AS INTEGER) AS day, count(*) AS n, sum(q.pct_chg - i.pct)::DOUBLE / count(*) AS mean_excess
    FROM windows w JOIN ix i ON i.pos BETWEEN w.zero - 20 AND w.zero + 20
    JOIN quotes q ON q.ts_code = w.ts_code AND q.trade_date = i.d AND q.pct_chg IS NOT NULL AND regexp_full_match(q.ts_code, '[0-9]{6}\.(SH|SZ|BJ)')
    GROUP BY ALL)
SELECT *, sum(mean_excess) OVER (PARTITION BY bk_type ORDER BY day) AS cum_excess FROM means
