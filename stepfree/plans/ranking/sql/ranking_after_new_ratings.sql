WITH new_ranking AS (
    SELECT station, total_validations, min(accessibility_level_id) AS new_score,
           row_number() OVER (ORDER BY new_score, total_validations DESC, station) AS new_rank
    FROM kept_areas JOIN exported_ratings ON area_id = zdaid JOIN totals USING (station)
    WHERE fetched_at = (SELECT max(fetched_at) FROM json_exports WHERE dataset = 'accessibility')
    GROUP BY station, total_validations
)
SELECT station AS id_zdc, coalesce(o.total_validations, n.total_validations) AS total_validations,
       score_pmr AS old_score, new_score, rank_priorite AS old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'entered'
            WHEN new_rank IS NULL THEN 'left'
            WHEN old_score IS DISTINCT FROM new_score THEN 'rescored'
            WHEN old_rank <> new_rank THEN 'moved'
            ELSE 'same' END AS movement
FROM ranking o FULL JOIN new_ranking n USING (station)
