WITH days AS (
    SELECT station, traffic_day, coalesce(sum(entries), 0) AS traffic,
           CASE WHEN count(*) OVER in_month >= 3 THEN median(traffic) OVER in_month
                WHEN count(*) OVER in_year >= 3 THEN median(traffic) OVER in_year
                ELSE 0 END AS usual
    FROM (
        SELECT * FROM typed
        WHERE station > 0 AND year(traffic_day) = 2024
        QUALIFY row_number() OVER (
            PARTITION BY station, traffic_day, code_stif_res, code_stif_arret, categorie_titre ORDER BY row_ord
        ) = 1
    )
    GROUP BY station, traffic_day
    WINDOW in_month AS (PARTITION BY station, month(traffic_day), weekday(traffic_day)),
           in_year AS (PARTITION BY station, weekday(traffic_day))
)
SELECT traffic_day, count(*) AS stations, count(*) FILTER (usual <= 0) AS unjudged_stations,
       count(*) FILTER (usual > 0 AND traffic < usual / 2) AS affected_stations,
       sum(usual - traffic) FILTER (usual > 0) AS lost_traffic,
       100 * sum(traffic) FILTER (usual > 0) / sum(usual) FILTER (usual > 0) AS traffic_pct
FROM days
GROUP BY traffic_day
HAVING affected_stations > (stations - unjudged_stations) / 2
