WITH placed AS (
    SELECT * FROM worst_areas WHERE score_pmr IS NOT NULL AND x_m IS NOT NULL AND y_m IS NOT NULL
)
SELECT s.station AS id_zdc, s.score_pmr, b.station AS better_id_zdc, b.score_pmr AS better_score,
       sqrt((s.x_m - b.x_m) ** 2 + (s.y_m - b.y_m) ** 2) AS distance_m
FROM placed s LEFT JOIN placed b ON b.score_pmr > s.score_pmr
QUALIFY row_number() OVER (PARTITION BY s.station ORDER BY distance_m, b.station) = 1
