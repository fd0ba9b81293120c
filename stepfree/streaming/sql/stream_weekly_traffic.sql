SELECT station AS id_zdc, date_trunc('week', traffic_day)::DATE AS week_start, coalesce(sum(entries), 0) AS traffic,
       count(DISTINCT traffic_day) AS days_reported
FROM (
    SELECT * FROM typed
    WHERE station IS NOT NULL AND traffic_day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station, traffic_day, code_stif_res, code_stif_arret, categorie_titre
        ORDER BY loaded_at DESC, row_ord DESC
    ) = 1
)
GROUP BY ALL
