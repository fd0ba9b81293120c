WITH orphans AS (
    SELECT station, libelle_arret,
           upper(regexp_replace(strip_accents(libelle_arret), '[^A-Za-z0-9]', '', 'g')) AS folded
    FROM typed_2024 ANTI JOIN areas USING (station)
    WHERE station > 0
    GROUP BY station, libelle_arret
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY count(libelle_arret) DESC, libelle_arret) = 1
),
candidates AS (
    SELECT *, upper(regexp_replace(strip_accents(zdaname), '[^A-Za-z0-9]', '', 'g')) AS folded FROM kept_areas
)
SELECT o.station AS id_zdc, libelle_arret, c.station AS matched_id_zdc, zdaname,
       levenshtein(o.folded, c.folded) AS edit_distance
FROM orphans o LEFT JOIN candidates c ON o.folded <> '' AND c.folded <> '' AND levenshtein(o.folded, c.folded) <= 2
QUALIFY row_number() OVER (PARTITION BY o.station ORDER BY edit_distance, c.row_ord) = 1
