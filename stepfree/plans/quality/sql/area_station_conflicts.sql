SELECT zdaid, count(*) AS row_count, count(DISTINCT station) AS stations,
       CASE WHEN stations = 0 THEN 'no_station'
            WHEN stations > 1 THEN 'several_stations'
            ELSE 'repeated' END AS problem,
       min(station) AS min_station, max(station) AS max_station
FROM areas
WHERE zdaid IS NOT NULL
GROUP BY zdaid
HAVING stations <> 1 OR row_count > 1
