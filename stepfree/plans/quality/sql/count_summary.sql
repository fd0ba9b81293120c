SELECT statistic, stat_value, format('{:,}', round_even(stat_value, 0)::BIGINT) AS formatted
FROM (
    SELECT count(entries)::DOUBLE AS "count", avg(entries) AS "mean", stddev_samp(entries) AS "std",
           min(entries) AS "min", quantile_cont(entries, 0.25) AS "25%", quantile_cont(entries, 0.5) AS "50%",
           quantile_cont(entries, 0.75) AS "75%", max(entries) AS "max"
    FROM typed_2024
) UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (COLUMNS(*)))
