WITH levels AS (
    SELECT station, zdaid, first(zdaname ORDER BY area_ord) AS zdaname, min(accessibility_level_id) AS level
    FROM rated_areas GROUP BY ALL
)
SELECT id_zdc, zdaid, l.zdaname, score_pmr, rank_priorite, count(*) OVER (PARTITION BY id_zdc) AS areas_to_fix,
       (SELECT min(level) FROM levels WHERE station = id_zdc AND level > score_pmr) AS next_score
FROM ranking JOIN levels l USING (station)
WHERE level = score_pmr
