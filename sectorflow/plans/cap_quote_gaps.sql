-- Security-days with a cap row but no quote, or a quote but no cap.
WITH c AS (SELECT DISTINCT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date FROM stock_caps),
q AS (SELECT DISTINCT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date FROM stock_quotes)
SELECT ts_code, trade_date, 'caps_only' AS side FROM c WHERE trade_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM q WHERE q.ts_code = c.ts_code AND q.trade_date = c.trade_date)
UNION ALL
SELECT ts_code, trade_date, 'quotes_only' AS side FROM q WHERE trade_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM c WHERE q.ts_code = c.ts_code AND q.trade_date = c.trade_date)
