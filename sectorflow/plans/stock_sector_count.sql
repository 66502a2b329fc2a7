-- Per stock, current sectors of each type.
WITH m AS (
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, bk_type, trim(stock_code, E' \t\n\r') AS stock_code,
           stock_name, update_date
    FROM members),
snap AS (SELECT bk_code, max(update_date) AS d FROM m WHERE update_date IS NOT NULL GROUP BY bk_code),
cur AS (SELECT m.* FROM m JOIN snap ON m.bk_code = snap.bk_code AND m.update_date = snap.d),
pairs AS (SELECT bk_code, stock_code, min(stock_name) AS stock_name FROM cur GROUP BY bk_code, stock_code),
names AS (SELECT bk_code, min(bk_name) AS bk_name FROM cur GROUP BY bk_code),
types AS (SELECT bk_code, min(bk_type) AS bk_type FROM cur GROUP BY bk_code)
SELECT p.stock_code, CAST(count(*) AS INTEGER) AS n_sectors,
       CAST(count(*) FILTER (WHERE t.bk_type = '行业板块') AS INTEGER) AS n_industry,
       CAST(count(*) FILTER (WHERE t.bk_type = '概念板块') AS INTEGER) AS n_concept,
       CAST(count(*) FILTER (WHERE t.bk_type = '地区板块') AS INTEGER) AS n_region
FROM pairs p JOIN types t ON t.bk_code = p.bk_code GROUP BY p.stock_code
