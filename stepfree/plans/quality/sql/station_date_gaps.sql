WITH in_scope AS (
    SELECT station, traffic_day FROM typed WHERE year(traffic_day) BETWEEN 2015 AND 2024
),
series AS (
    SELECT * FROM in_scope WHERE station IS NOT NULL UNION SELECT NULL, traffic_day FROM in_scope
)
SELECT station AS id_zdc, traffic_day + 1 AS gap_start,
       lead(traffic_day) OVER (PARTITION BY station ORDER BY traffic_day) - 1 AS gap_end,
       gap_end - gap_start + 1 AS missing_days
FROM series
QUALIFY missing_days > 0
