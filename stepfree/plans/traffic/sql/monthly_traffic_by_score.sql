SELECT *, 100 * total_validations
          / nullif(sum(total_validations) OVER (PARTITION BY month_start, categorie_titre), 0) AS share_pct
FROM (
    SELECT date_trunc('month', traffic_day)::DATE AS month_start, categorie_titre, score_pmr,
           count(DISTINCT station) AS stations, coalesce(sum(entries), 0) AS total_validations
    FROM first_rows_2024 JOIN worst_areas USING (station)
    GROUP BY ALL
)
