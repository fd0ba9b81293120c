SELECT cell_size_m, floor(x_m / cell_size_m)::BIGINT AS cell_x, floor(y_m / cell_size_m)::BIGINT AS cell_y,
       count(*) AS stations, sum(total_validations) AS total_validations, min(score_pmr) AS worst_score,
       min(rank_priorite) AS best_rank, arg_min(id_zdc, rank_priorite) AS top_id_zdc
FROM (SELECT *, unnest([2000, 8000, 32000]::BIGINT[]) AS cell_size_m FROM ranking)
WHERE x_m IS NOT NULL AND y_m IS NOT NULL
GROUP BY ALL
