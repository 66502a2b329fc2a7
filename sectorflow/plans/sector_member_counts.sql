-- Member count of each sector in the newest snapshot.
WITH m AS (
    SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, trim(stock_code, E' \t\n\r') AS stock_code, update_date FROM members)
SELECT bk_code, min(bk_name) AS bk_name, count(DISTINCT stock_code) AS ct
FROM m WHERE update_date = (SELECT max(update_date) FROM members)
GROUP BY bk_code
