WITH first_rows AS (
    SELECT * FROM typed JOIN range(2015, 2025) years (data_year) ON contains(source_file, data_year::VARCHAR)
    QUALIFY row_number() OVER (PARTITION BY data_year, station, jour, categorie_titre ORDER BY row_ord) = 1
),
yearly AS (
    SELECT data_year, station AS id_zdc, score_pmr, coalesce(sum(entries), 0) AS total_validations,
           row_number() OVER (
               PARTITION BY data_year ORDER BY score_pmr, total_validations DESC, station
           ) AS rank_priorite
    FROM first_rows JOIN worst_areas USING (station)
    GROUP BY data_year, station, score_pmr
)
SELECT later.*, earlier.rank_priorite - later.rank_priorite AS places_gained
FROM yearly later LEFT JOIN yearly earlier ON earlier.id_zdc = later.id_zdc AND earlier.data_year = later.data_year - 1
