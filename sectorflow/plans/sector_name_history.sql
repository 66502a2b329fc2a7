-- Names each sector carried and when.
SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, bk_name, min(update_date) AS first_date, max(update_date) AS last_date,
       CAST(count(DISTINCT update_date) AS INTEGER) AS n_snapshots
FROM members WHERE update_date IS NOT NULL AND bk_name IS NOT NULL GROUP BY 1, 2
