-- Stocks joining or leaving each sector between consecutive snapshot dates.
WITH p AS (SELECT DISTINCT upper(trim(bk_code, E' \t\n\r')) AS bk_code, trim(stock_code, E' \t\n\r') AS stock_code, update_date
           FROM members WHERE update_date IS NOT NULL),
d AS (SELECT update_date, lag(update_date) OVER (ORDER BY update_date) AS prev FROM (SELECT DISTINCT update_date FROM p))
SELECT a.bk_code, a.stock_code, d.update_date, 'joined' AS change
FROM p a JOIN d ON d.update_date = a.update_date AND d.prev IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM p b WHERE b.bk_code = a.bk_code AND b.stock_code = a.stock_code AND b.update_date = d.prev)
UNION ALL
SELECT a.bk_code, a.stock_code, d.update_date, 'left' AS change
FROM p a JOIN d ON d.prev = a.update_date
WHERE NOT EXISTS (SELECT 1 FROM p b WHERE b.bk_code = a.bk_code AND b.stock_code = a.stock_code AND b.update_date = d.update_date)
