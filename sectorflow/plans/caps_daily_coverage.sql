-- Per trading day, the share of active listed securities with a cap row.
WITH c AS (SELECT DISTINCT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date FROM stock_caps),
cc AS (SELECT * FROM c WHERE trade_date IS NOT NULL),
d AS (SELECT DISTINCT trade_date FROM cc),
l AS (SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(list_date, '[0-9]{8}') THEN try_strptime(list_date, '%Y%m%d')::DATE END AS ld, CASE WHEN regexp_full_match(delist_date, '[0-9]{8}') THEN try_strptime(delist_date, '%Y%m%d')::DATE END AS dd FROM listings),
a AS (SELECT d.trade_date, l.ts_code FROM d JOIN l ON l.ld <= d.trade_date AND (l.dd IS NULL OR l.dd > d.trade_date)),
g AS (SELECT a.trade_date, count(*) AS n_active, count(cc.ts_code) AS n_with_caps
      FROM a LEFT JOIN cc ON cc.ts_code = a.ts_code AND cc.trade_date = a.trade_date GROUP BY a.trade_date)
SELECT d.trade_date, CAST(coalesce(g.n_active, 0) AS INTEGER) AS n_active,
       CAST(coalesce(g.n_with_caps, 0) AS INTEGER) AS n_with_caps,
       CASE WHEN g.n_active > 0 THEN g.n_with_caps / g.n_active END AS coverage
FROM d LEFT JOIN g ON g.trade_date = d.trade_date
