"""Low-cost approximations and samples over the full history. None of them shuffles the raw validation rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.operators.sampling import sample_per_group
from stepfree.plans.priority import STATION_GRAIN
from stepfree.plans.terms import CATEGORY, COUNT, STATION, cast_validations
from stepfree.sources.tables import Tables
from stepfree.storage.scratch import materialize

PERCENTILES = [25, 50, 75, 99]

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# HyperLogLog (HLL) sketches with 2^15 registers have a standard error of about 0.6%.
SKETCH_BITS = 15


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of the counts for each ticket category."""
    return estimate_quantiles(Tables(spark, data_dir).validations)


def estimate_quantiles(validations: DataFrame) -> DataFrame:
    """Return one row per category and percentile. Each ``estimate`` is a count observed in that category."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx(COUNT, probabilities, QUANTILE_ACCURACY).alias(
        "estimates"
    )
    exploded_estimates = F.inline(
        F.arrays_zip(F.lit(PERCENTILES).cast("array<bigint>"), "estimates")
    )
    return (
        cast_validations(validations)
        .groupBy(CATEGORY)
        .agg(F.count(COUNT).alias("value_count"), estimates)
        .select("*", exploded_estimates.alias("percentile_no", "estimate"))
        .select(CATEGORY, "percentile_no", "value_count", "estimate")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of stations and deduplication keys, per file and overall, to monitor duplication."""
    return estimate_distinct_keys(Tables(spark, data_dir).validations)


def estimate_distinct_keys(validations: DataFrame) -> DataFrame:
    """Return HLL estimates per file, plus a grand total row (null ``source_file``) from the merged sketches."""
    # xxhash64 skips nulls, so hash the null flags too to distinguish keys with nulls in different columns.
    key_hash = F.xxhash64(STATION, *STATION_GRAIN, *map(F.isnull, STATION_GRAIN))
    file_sketches = (
        cast_validations(validations)
        .dropna(subset=STATION)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(STATION, SKETCH_BITS).alias("stations"),
            F.hll_sketch_agg(key_hash, SKETCH_BITS).alias("keys"),
        )
    )
    # A placeholder row with no sketches guarantees a grand total row even if no file has a station.
    placeholder_row = validations.sparkSession.range(1, numPartitions=1).toDF("rows")
    rollup_rows = file_sketches.withColumn(
        "source_file", F.explode(F.array("source_file", F.lit(None)))
    )
    by_file = rollup_rows.unionByName(
        placeholder_row, allowMissingColumns=True
    ).groupBy("source_file")
    return by_file.agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
        F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("approx_keys"),
    )


def approx_busiest_stations(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the stations that account for at least ``min_share`` of all traffic over the full history."""
    return find_heavy_hitters(Tables(spark, data_dir).validations, min_share)


def find_heavy_hitters(validations: DataFrame, min_share: float) -> DataFrame:
    """Return stations with at least ``min_share`` of the traffic, summing positive counts without deduplication.

    Each task shuffles one partial sum per station, which is no more data than a sketch would need. The only
    error therefore comes from floating-point addition, and the threshold includes a tolerance for it.
    """
    positive_count = F.when(F.col(COUNT) > 0, F.col(COUNT))
    by_station = cast_validations(validations).dropna(subset=STATION).groupBy(STATION)
    station_totals = materialize(
        by_station.agg(F.sum(positive_count).alias("approx_traffic"))
    )
    with_network_total = station_totals.withColumn(
        "network_traffic", station_totals.agg(F.sum("approx_traffic")).scalar()
    )
    return with_network_total.filter(
        F.col("approx_traffic") >= F.col("network_traffic") * min_share * (1 - 1e-9)
    )


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of raw rows from each period file for manual review."""
    raw_validations = Tables(spark, data_dir).validations.select(
        "row_ord", "source_file", "jour", STATION, CATEGORY, COUNT
    )
    return sample_per_group(raw_validations, "source_file", "row_ord", size, seed)
