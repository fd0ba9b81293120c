SELECT table_name, check_name, check_value::DOUBLE AS check_value
FROM (VALUES
    ('validations', 'rows', (SELECT count(*) FROM typed_2024)),
    ('validations', 'missing_counts', (SELECT count(*) - count(entries) FROM typed_2024)),
    ('validations', 'no_station_pct', (
        SELECT 100 * coalesce(sum(entries) FILTER (station IS NULL), 0) / nullif(sum(entries), 0) FROM typed_2024
    )),
    ('validations', 'orphan_rows', (SELECT count(*) FROM typed_2024 ANTI JOIN areas USING (station))),
    ('validations', 'repeated_rows', (
        SELECT count(*) - count(DISTINCT (jour, station, code_stif_arret, categorie_titre, nb_vald))
        FROM typed_2024
        WHERE COLUMNS(['jour', 'station', 'code_stif_arret', 'categorie_titre', 'nb_vald']) IS NOT NULL
    )),
    ('stop_areas', 'rows', (SELECT count(*) FROM areas)),
    ('stop_areas', 'null_types', (SELECT count(*) - count(zdatype) FROM areas)),
    ('stop_areas', 'repeated_ids', (SELECT count(*) - count(DISTINCT [zdaid]) FROM areas)),
    ('stop_areas', 'homonyms', (
        SELECT count(*) FROM (
            SELECT 1 FROM areas WHERE zdaname IS NOT NULL AND zdatown IS NOT NULL
            GROUP BY zdaname, zdatown HAVING count(DISTINCT zdaid) > 1
        )
    )),
    ('stop_areas', 'one_station_per_area', (
        NOT EXISTS (SELECT 1 FROM areas WHERE zdaid IS NOT NULL GROUP BY zdaid HAVING count(DISTINCT station) <> 1)
    )::INT),
    ('accessibility', 'rows', (SELECT count(*) FROM ratings)),
    ('accessibility', 'repeated_ids', (SELECT count(*) - count(DISTINCT [stop_point_id]) FROM ratings)),
    ('accessibility', 'unmatched_rows', (SELECT count(*) FROM ratings ANTI JOIN areas ON area_id = zdaid)),
    ('accessibility', 'unmatched_pct', (
        SELECT 100 * count(*) / nullif((SELECT count(*) FROM ratings), 0)
        FROM ratings ANTI JOIN areas ON area_id = zdaid
    ))
) checks (table_name, check_name, check_value)
