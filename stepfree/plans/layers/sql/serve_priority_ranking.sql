SELECT score_pmr, count(*) AS stations, sum(total_validations) AS total_validations,
       min(rank_priorite) AS first_rank, max(rank_priorite) AS last_rank,
       first(id_zdc ORDER BY rank_priorite) AS top_id_zdc, first(zdaname ORDER BY rank_priorite) AS top_zdaname
FROM ranking
GROUP BY score_pmr
