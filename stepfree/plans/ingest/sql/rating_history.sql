WITH levels AS (
    SELECT area_id, fetched_at, min(accessibility_level_id) AS level
    FROM exported_ratings WHERE area_id IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at) AS snapshot_no FROM snapshots WHERE dataset = 'accessibility'
),
runs AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY area_id, level ORDER BY fetched_at) AS run
    FROM levels JOIN calendar USING (fetched_at)
)
SELECT area_id, min(fetched_at) AS valid_from, last(next_at ORDER BY fetched_at) AS valid_to,
       level AS accessibility_level_id
FROM runs
GROUP BY area_id, level, run
