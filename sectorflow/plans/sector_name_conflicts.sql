-- Sector snapshots carrying more than one name.
WITH r AS (SELECT upper(trim(bk_code, E' \t\n\r')) AS bk_code, update_date, bk_name FROM members WHERE update_date IS NOT NULL),
g AS (SELECT bk_code, update_date, list_sort(list(DISTINCT bk_name) FILTER (WHERE bk_name IS NOT NULL)) AS names,
             bool_or(bk_name IS NULL) AS has_null FROM r GROUP BY 1, 2)
SELECT bk_code, update_date, CAST(len(names) + CASE WHEN has_null THEN 1 ELSE 0 END AS INTEGER) AS n_names,
       names, has_null
FROM g WHERE len(names) + CASE WHEN has_null THEN 1 ELSE 0 END > 1
