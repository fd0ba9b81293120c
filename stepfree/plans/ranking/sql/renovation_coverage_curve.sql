SELECT rank_priorite, id_zdc, score_pmr, total_validations,
       sum(total_validations) OVER (ORDER BY rank_priorite) AS cumulative_validations,
       100 * cumulative_validations / nullif(sum(total_validations) OVER (), 0) AS cumulative_pct,
       100 * sum(total_validations) OVER (PARTITION BY score_pmr ORDER BY rank_priorite)
           / nullif(sum(total_validations) OVER (PARTITION BY score_pmr), 0) AS band_pct
FROM ranking
