SELECT *, gold_rank - rank_priorite AS places_gained
FROM (
    SELECT id_zdc, score_pmr, stop_total AS total_validations,
           row_number() OVER (ORDER BY score_pmr, stop_total DESC, station) AS rank_priorite,
           ranking.rank_priorite AS gold_rank
    FROM ranking JOIN stop_totals USING (station)
)
