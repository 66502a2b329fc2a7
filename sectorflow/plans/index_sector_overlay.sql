-- Main index close beside each stored sector cap over the year to 2024-12-31.
WITH s AS (
    SELECT DISTINCT upper(trim(bk_code, E' \t\n\r')) AS bk_code, CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, total_mv FROM sector_series),
i AS (SELECT trade_date, close FROM (
        SELECT CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END AS trade_date, close, row_number() OVER (
            PARTITION BY CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END ORDER BY close DESC, pct_chg DESC) AS rn
        FROM index_quotes WHERE upper(trim(ts_code, E' \t\n\r')) = '000001.SH') WHERE rn = 1)
SELECT s.bk_code, CAST(row_number() OVER (PARTITION BY s.bk_code ORDER BY s.trade_date) - 1 AS INTEGER) AS pos,
       s.trade_date, i.close, s.total_mv
FROM s JOIN i ON i.trade_date = s.trade_date
WHERE s.trade_date > DATE '2023-12-31'
