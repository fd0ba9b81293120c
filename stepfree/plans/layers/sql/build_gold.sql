WITH silver AS (
    SELECT * FROM typed_2024 JOIN rated_areas USING (station)
),
traffic AS (
    SELECT station, coalesce(sum(entries), 0) AS total_validations
    FROM (
        SELECT * FROM silver
        QUALIFY row_number() OVER (PARTITION BY station, jour, categorie_titre ORDER BY row_ord) = 1
    )
    GROUP BY station
),
worst AS (
    SELECT * FROM silver
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY accessibility_level_id, area_ord, rating_ord) = 1
)
SELECT station AS id_zdc, accessibility_level_id AS score_pmr, accessibility_level_name AS score_pmr_label,
       zdaname, zdatown, zdatype, total_validations,
       row_number() OVER (ORDER BY accessibility_level_id, total_validations DESC, station) AS rank_priorite
FROM worst JOIN traffic USING (station)
