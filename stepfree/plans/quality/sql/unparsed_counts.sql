SELECT nb_vald, count(*) AS row_count, count(DISTINCT source_file) AS files,
       100 * count(*) / (SELECT count(*) FROM validations) AS row_pct,
       row_number() OVER (ORDER BY count(*) DESC, nb_vald) AS sort_no
FROM typed
WHERE entries IS NULL
GROUP BY nb_vald
