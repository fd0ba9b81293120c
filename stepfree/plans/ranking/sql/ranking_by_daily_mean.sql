WITH means AS (
    SELECT station, count(DISTINCT traffic_day) AS days, sum(entries) / days AS daily_mean
    FROM first_rows_2024
    WHERE entries IS NOT NULL AND year(traffic_day) = 2024
    GROUP BY station
)
SELECT id_zdc, score_pmr, coalesce(days, 0) AS counted_days, daily_mean,
       row_number() OVER (ORDER BY score_pmr, daily_mean DESC NULLS LAST, station) AS rank_priorite,
       ranking.rank_priorite AS gold_rank
FROM ranking LEFT JOIN means USING (station)
