SELECT row_ord, source_file, jour, nb_vald, concat_ws(
           ',',
           CASE WHEN station IS NULL THEN 'no_station' END,
           CASE WHEN traffic_day IS NULL THEN 'no_day' END,
           CASE WHEN year(traffic_day) NOT BETWEEN 2015 AND 2024 THEN 'out_of_scope' END,
           CASE WHEN entries IS NULL THEN 'no_count' END,
           CASE WHEN entries <= 0 THEN 'not_positive' END,
           CASE WHEN has_stop AND traffic_day IS NOT NULL AND row_number() OVER copies > 1 THEN 'repeat' END
       ) AS problems
FROM typed
WINDOW copies AS (PARTITION BY code_stif_res, code_stif_arret, traffic_day, categorie_titre ORDER BY row_ord)
QUALIFY problems <> ''
