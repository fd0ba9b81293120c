SELECT zdatown, row_number() OVER (PARTITION BY zdatown ORDER BY rank_priorite) AS town_rank, id_zdc, zdaname,
       score_pmr, total_validations, rank_priorite, count(*) OVER (PARTITION BY zdatown) AS town_stations
FROM ranking
QUALIFY town_rank <= 3
