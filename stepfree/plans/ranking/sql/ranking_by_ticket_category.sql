SELECT categorie_titre, station AS id_zdc, score_pmr, coalesce(sum(entries), 0) AS total_validations,
       row_number() OVER (
           PARTITION BY categorie_titre ORDER BY score_pmr, total_validations DESC, station
       ) AS rank_priorite
FROM first_rows_2024 JOIN worst_areas USING (station)
GROUP BY categorie_titre, station, score_pmr
