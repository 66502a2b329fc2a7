-- One row per index and day.
SELECT ts_code, trade_date, close, pct_chg FROM (
    SELECT upper(trim(ts_code, E' \t\n\r')) AS ts_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, close, pct_chg,
           row_number() OVER (PARTITION BY upper(trim(ts_code, E' \t\n\r')), CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END
                              ORDER BY close DESC, pct_chg DESC) AS rn
    FROM index_quotes) WHERE rn = 1 AND trade_date IS NOT NULL
