-- Shared members and Jaccard similarity of sector pairs.
WITH m AS (
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, bk_type, trim(stock_code, E' \t\n\r') AS stock_code,
           stock_name, update_date
    FROM members),
snap AS (SELECT bk_code, max(update_date) AS d FROM m WHERE update_date IS NOT NULL GROUP BY bk_code),
cur AS (SELECT m.* FROM m JOIN snap ON m.bk_code = snap.bk_code AND m.update_date = snap.d),
pairs AS (SELECT bk_code, stock_code, min(stock_name) AS stock_name FROM cur GROUP BY bk_code, stock_code),
names AS (SELECT bk_code, min(bk_name) AS bk_name FROM cur GROUP BY bk_code),
n AS (SELECT bk_code, count(*) AS n FROM pairs GROUP BY bk_code),
s AS (SELECT a.bk_code AS bk_a, b.bk_code AS bk_b, count(*) AS shared
      FROM pairs a JOIN pairs b ON a.stock_code = b.stock_code AND a.bk_code < b.bk_code GROUP BY 1, 2)
SELECT s.bk_a, s.bk_b, CAST(na.n AS INTEGER) AS n_a, CAST(nb.n AS INTEGER) AS n_b, CAST(s.shared AS INTEGER) AS shared,
       s.shared / (na.n + nb.n - s.shared) AS jaccard
FROM s JOIN n na ON na.bk_code = s.bk_a JOIN n nb ON nb.bk_code = s.bk_b
