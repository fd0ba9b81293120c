SELECT station AS id_zdc, first(libelle_arret ORDER BY row_ord) AS libelle_arret, count(*) AS row_count,
       count(DISTINCT (code_stif_res, code_stif_arret)) FILTER (has_stop) AS stops,
       coalesce(sum(entries), 0) AS total_count,
       100 * total_count / (SELECT nullif(sum(entries), 0) FROM typed_2024) AS traffic_pct
FROM typed_2024 ANTI JOIN areas USING (station)
GROUP BY station
