WITH days AS (
    SELECT station, traffic_day, coalesce(sum(entries), 0) AS traffic
    FROM (
        SELECT * FROM typed
        WHERE station IS NOT NULL AND traffic_day IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station, traffic_day, code_stif_res, code_stif_arret, categorie_titre ORDER BY row_ord
        ) = 1
    )
    GROUP BY ALL
)
SELECT station AS id_zdc, traffic_day, traffic,
       avg(traffic) OVER (PARTITION BY station ORDER BY traffic_day RANGE INTERVAL 6 DAYS PRECEDING) AS mean_7d,
       score_pmr
FROM days LEFT JOIN worst_areas USING (station)
