"""Data quality checks on validation counts: parse failures, distribution statistics and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.defaults import YEAR
from stepfree.functions.numbers import format_whole, parse_number, percentage, total
from stepfree.operators.ordering import number_rows
from stepfree.operators.profiling import key_frequencies
from stepfree.operators.quantiles import (
    QUARTILES,
    cumulative_frequencies,
    quantile,
    quartiles,
    with_fences,
)
from stepfree.plans.terms import (
    CATEGORY,
    COUNT,
    STOP,
    filter_by_file_year,
    cast_validations,
)
from stepfree.sources.tables import Tables

# The histogram runs from 1 to 10^5 in 49 bins of equal width on a logarithmic scale.
HISTOGRAM_DECADES = 5
HISTOGRAM_BINS = 49


def unparsed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw count strings that fail numeric parsing, most frequent first."""
    return count_unparsed_values(Tables(spark, data_dir).validations)


def count_unparsed_values(validations: DataFrame) -> DataFrame:
    """Return one row per unparseable count value, including null, with its percentage of all validation rows."""
    unparsed_values = (
        validations.filter(parse_number(F.col(COUNT)).isNull())
        .groupBy(COUNT)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("files"),
        )
        .withColumn(
            "row_pct", percentage("row_count", validations.agg(F.count("*")).scalar())
        )
    )
    return number_rows(
        unparsed_values, [F.desc("row_count"), F.asc_nulls_last(COUNT)], "sort_no"
    )


def count_summary(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Return summary statistics for a year's counts, formatted for reporting."""
    return compute_summary_stats(_read_typed_validations(spark, data_dir, year), COUNT)


def compute_summary_stats(df: DataFrame, column: str) -> DataFrame:
    """Compute a column's count, mean, sample standard deviation, min, max and exact quartiles, ignoring nulls."""
    frequencies = cumulative_frequencies(df, column)
    value = F.col("value")
    frequency = F.col("frequency")
    value_count = total("frequency")
    mean = F.try_divide(F.sum(value * frequency), value_count)
    centred = frequencies.withColumn(
        "deviation", value - frequencies.agg(mean).scalar()
    )
    stat_exprs = {
        "count": value_count,
        "mean": mean,
        "std": F.sqrt(
            F.try_divide(F.sum(F.pow("deviation", 2) * frequency), value_count - 1)
        ),
        "min": F.min(value),
        **{
            f"{probability:.0%}": quantile(probability)
            for probability in QUARTILES.values()
        },
        "max": F.max(value),
    }
    wide_stats = centred.agg(
        *(expr.cast("double").alias(name) for name, expr in stat_exprs.items())
    )
    summary = wide_stats.unpivot([], list(stat_exprs), "statistic", "stat_value")
    return summary.withColumn("formatted", format_whole(F.col("stat_value")))


def count_boxplot(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Return box plot statistics for a year's counts: quartiles, whiskers and outlier counts."""
    return compute_boxplot_stats(_read_typed_validations(spark, data_dir, year), COUNT)


def compute_boxplot_stats(df: DataFrame, column: str) -> DataFrame:
    """Compute a column's box plot statistics as a single row.

    The whiskers are the min and max values within the fences. Values outside the fences are outliers.
    """
    frequencies = cumulative_frequencies(df, column)
    with_bounds = frequencies.withColumn(
        "box",
        quartiles(frequencies).select(F.struct("fence_low", "fence_high")).scalar(),
    )
    value = F.col("value")
    frequency = F.col("frequency")
    lower_fence = F.col("box.fence_low")
    upper_fence = F.col("box.fence_high")
    inlier_value = F.when(value.between(lower_fence, upper_fence), value)
    return with_bounds.agg(
        total(frequency).alias("value_count"),
        *(quantile(probability).alias(name) for name, probability in QUARTILES.items()),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        total(F.when(value < lower_fence, frequency)).alias("outliers_low"),
        total(F.when(value > upper_fence, frequency)).alias("outliers_high"),
    )


def count_log_histogram(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Bin a year's counts on a logarithmic scale from 1 to 100,000."""
    return compute_log_histogram(
        _read_typed_validations(spark, data_dir, year),
        COUNT,
        HISTOGRAM_DECADES,
        HISTOGRAM_BINS,
    )


def compute_log_histogram(
    df: DataFrame, column: str, decades: int, num_bins: int
) -> DataFrame:
    """Compute a log-scale histogram, including empty bins.

    Each bin includes its lower edge. The last bin also includes its upper edge.
    """
    edges = F.lit(
        [10 ** (decades * edge_index / num_bins) for edge_index in range(num_bins + 1)]
    )
    value, bin_no = F.col(column), F.col("bin_no")
    # Use log10 only to find the nearest edge, then compare against that edge to avoid rounding errors.
    nearest_edge = F.rint(F.log10(value) * num_bins / decades).cast("int")
    assigned_bin = F.least(
        nearest_edge + (value >= F.get(edges, nearest_edge)).cast("int"),
        F.lit(num_bins),
    )
    binned = df.select(
        F.when(value.between(1, 10**decades), assigned_bin).otherwise(0).alias("bin_no")
    )
    all_bins = df.sparkSession.range(1, num_bins + 1, numPartitions=1).toDF("bin_no")
    return all_bins.join(key_frequencies(binned, ["bin_no"]), "bin_no", "left").select(
        bin_no,
        F.get(edges, bin_no.cast("int") - 1).alias("lower_edge"),
        F.get(edges, bin_no.cast("int")).alias("upper_edge"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
    )


def stop_count_outliers(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """List a year's counts that are outliers for their stop and ticket category."""
    return find_outliers(filter_by_file_year(Tables(spark, data_dir).validations, year))


def find_outliers(validations: DataFrame) -> DataFrame:
    """Return the validations whose count is outside the box plot fences for their stop and category."""
    group_cols = [*STOP, CATEGORY]
    counts = cast_validations(validations.dropna(subset=STOP)).select(
        "row_ord", "jour", *group_cols, COUNT
    )
    return with_fences(counts, COUNT, group_cols).filter(
        ~F.col(COUNT).between(F.col("fence_low"), F.col("fence_high"))
    )


def _read_typed_validations(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return cast_validations(
        filter_by_file_year(Tables(spark, data_dir).validations, year)
    )
