SELECT grouping(zdatown, zdatype, score_pmr) AS summed_over, zdatown, zdatype, score_pmr, count(*) AS stations,
       sum(total_validations) AS total_validations, min(rank_priorite) AS best_rank
FROM ranking
GROUP BY CUBE (zdatown, zdatype, score_pmr)
HAVING count(*) > 0
