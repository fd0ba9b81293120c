"""Deterministic stratified sampling with a fixed sample size per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepfree.operators.dedup import top_per_key
from stepfree.operators.joins import lookup_join
from stepfree.operators.profiling import key_frequencies


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` rows per group, or all rows of a smaller group, and add a sampling ``weight``.

    Each row gets a uniform score from a hash of its id, and the lowest scores are selected, so the sample doesn't
    depend on row order. Before sorting, each group is prefiltered to about 2 * sample_size + 400 candidates.
    The probability that this leaves fewer than ``sample_size`` is below 1 in 10^80.
    """
    with_group_size = lookup_join(
        df, key_frequencies(df, [group_col]), [group_col], nulls_match=True
    )
    score = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) / float(2**53)
    candidates = with_group_size.filter(
        score * F.col("row_count") <= 2 * sample_size + 400
    )
    sampled = top_per_key(
        candidates, [group_col], [score, id_col], sample_size, "_place"
    )
    return sampled.select(
        *df.columns,
        (F.col("row_count") / F.least("row_count", F.lit(sample_size))).alias("weight")
    )
