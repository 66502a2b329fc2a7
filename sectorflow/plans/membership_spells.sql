-- Runs of consecutive snapshot dates at which a stock is in a sector.
WITH p AS (SELECT DISTINCT upper(trim(bk_code, E' \t\n\r')) AS bk_code, trim(stock_code, E' \t\n\r') AS stock_code, update_date
           FROM members WHERE update_date IS NOT NULL),
d AS (SELECT update_date, row_number() OVER (ORDER BY update_date) AS seq FROM (SELECT DISTINCT update_date FROM p)),
i AS (SELECT p.*, d.seq - row_number() OVER (PARTITION BY p.bk_code, p.stock_code ORDER BY d.seq) AS island
      FROM p JOIN d USING (update_date))
SELECT bk_code, stock_code, min(update_date) AS first_date, max(update_date) AS last_date,
       CAST(count(*) AS INTEGER) AS n_snapshots FROM i GROUP BY bk_code, stock_code, island
