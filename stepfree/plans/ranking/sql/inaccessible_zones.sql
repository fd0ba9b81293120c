WITH RECURSIVE placed AS (
    SELECT * FROM ranking WHERE score_pmr = 1 AND x_m IS NOT NULL AND y_m IS NOT NULL
),
neighbours AS (
    SELECT a.station, b.station AS neighbour
    FROM placed a JOIN placed b ON (a.x_m - b.x_m) ** 2 + (a.y_m - b.y_m) ** 2 <= 1500 ** 2
),
reached (origin, station) AS (
    SELECT station, station FROM placed
    UNION
    SELECT origin, neighbour FROM reached JOIN neighbours USING (station)
)
SELECT origin AS id_zdc, min(station) AS zone_id, count(*) AS zone_stations, sum(total_validations) AS zone_validations
FROM reached JOIN placed USING (station)
GROUP BY origin
