WITH current_stations AS (
    SELECT code_stif_res, code_stif_arret, last(station ORDER BY loaded_at, row_ord) AS current_station
    FROM typed WHERE station > 0 GROUP BY ALL
),
moved AS (
    SELECT *, coalesce(current_station, station) AS new_station,
           row_number() OVER (PARTITION BY new_station, jour, categorie_titre ORDER BY row_ord) AS place
    FROM typed LEFT JOIN current_stations USING (code_stif_res, code_stif_arret)
)
SELECT new_station AS id_zdc, score_pmr, coalesce(sum(entries) FILTER (place = 1), 0) AS total_validations,
       count(*) FILTER (moved.station IS DISTINCT FROM new_station) AS moved_rows,
       row_number() OVER (ORDER BY score_pmr, total_validations DESC, new_station) AS rank_priorite
FROM moved JOIN worst_areas ON worst_areas.station = new_station
GROUP BY new_station, score_pmr
