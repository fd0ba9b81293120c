SELECT code_stif_res, code_stif_arret, traffic_day, categorie_titre, count(DISTINCT source_file) AS files,
       count(*) AS row_count, arg_min(source_file, row_ord) AS first_file,
       min(entries) AS min_count, max(entries) AS max_count, count(DISTINCT [entries]) > 1 AS conflicting
FROM typed
WHERE has_stop AND traffic_day IS NOT NULL
GROUP BY ALL
HAVING files > 1
