"""Fuzzy matching that finds the true closest reference string within two edits, without a cross join.

Each reference string is split into segments. Two edits affect at most two segments, so removing some pair of
segments leaves a remainder that also appears in the probe string, at nearly the same offsets. These remainders are
the blocking keys that assign strings to buckets.

Strings with a common stem fall into one hot bucket and differ only in the two removed segments, called the core.
Long cores are split recursively. Short cores are expanded into patterns with one wildcard per edit. Strings that
share a pattern are within as many edits as it has wildcards, so only the lowest id per pattern is needed. This bounds
the number of candidates per probe, regardless of how many strings are similar to it.

Each string produces dozens to hundreds of buckets, so bucket tables are never broadcast.
"""

from functools import reduce
from itertools import combinations, count, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.operators.dedup import first_per_key
from stepfree.operators.joins import materialize_and_coalesce, measured, salted_join
from stepfree.storage.scratch import materialize

MAX_EDITS = 2
SEGMENTS = 10

# Maximum reference strings per bucket for pairwise comparison, and maximum core length for wildcard expansion.
SMALL_BUCKET, SHORT_CORE = 3, 11

SEGMENT_PAIRS = list(combinations(range(SEGMENTS), MAX_EDITS))
# An edit changes its segment's length by -1 (deletion), 0 (substitution) or +1 (insertion).
LENGTH_DELTA_PAIRS = list(product((-1, 0, 1), repeat=MAX_EDITS))

# Subsequent control characters separate the two segments of a core, with a different separator at each depth.
WILDCARD = "\x01"


def find_closest_matches(
    probes: DataFrame,
    probe_col: str,
    reference: DataFrame,
    reference_col: str,
    id_col: str,
) -> DataFrame:
    """Match each distinct probe string to its closest reference row within a Levenshtein distance of 2.

    Adds ``edit_distance`` and drops unmatched probes. Ties are broken by the lowest ``id_col``, a unique bigint.
    ``reference`` is read several times. Strings must not contain control characters.
    """
    probes = materialize(
        probes.select(probe_col)
        .distinct()
        .withColumn("probe", F.monotonically_increasing_id())
    )
    pairs = find_candidate_pairs(
        probes.select("probe", probe_col), reference.select(id_col, reference_col)
    )
    candidates = salted_join(
        materialize_and_coalesce(
            pairs.toDF("probe", id_col).join(probes.hint("merge"), "probe")
        ),
        reference,
        [id_col],
    )
    scored = candidates.withColumn(
        "edit_distance",
        F.levenshtein(probe_col, reference_col, MAX_EDITS).cast("bigint"),
    )
    matches = scored.filter(F.col("edit_distance") >= 0)
    return first_per_key(
        matches,
        [probe_col],
        ["edit_distance", id_col],
        [*reference.columns, "edit_distance"],
    )


def find_candidate_pairs(probes: DataFrame, reference: DataFrame) -> DataFrame:
    """Return candidate id pairs that include each probe's best match. Both inputs have an id and a text column."""
    probes, reference = (
        side.toDF("id", "core").withColumn("bucket", F.lit(0))
        for side in (probes, reference)
    )
    candidate_dfs = []
    is_hot = F.col("texts") > SMALL_BUCKET
    is_short = F.col("longest") <= SHORT_CORE
    for depth in count(1):
        separator = chr(ord(WILDCARD) + depth)
        probes, reference = _explode_segment_buckets(
            probes, LENGTH_DELTA_PAIRS, separator
        ), _explode_segment_buckets(reference, [(0, 0)], separator)
        # Keep only the few buckets that appear on both sides.
        reference = materialize_and_coalesce(
            _join_on_bucket(reference, probes.select("bucket"), "left_semi")
        )
        bucket_stats = reference.groupBy("bucket").agg(
            F.count("*").alias("texts"), F.max(F.length("core")).alias("longest")
        )
        shared_buckets = measured(
            bucket_stats, crowded_core=F.max(F.when(is_hot, F.col("longest")))
        )
        probes, reference = (
            materialize_and_coalesce(_join_on_bucket(side, shared_buckets.rows))
            for side in (probes, reference)
        )
        candidate_dfs.append(
            _match_buckets(probes.filter(~is_hot), reference.filter(~is_hot))
        )
        if max_core_length := shared_buckets.metrics["crowded_core"] or 0:
            # Deduplicate, since a probe can map to the same bucket in many ways.
            probes, reference = probes.filter(is_hot).distinct(), reference.filter(
                is_hot
            )
            min_ids = materialize_and_coalesce(
                _explode_wildcard_patterns(reference.filter(is_short))
                .groupBy("bucket")
                .agg(F.min("id").alias("id"))
            )
            candidate_dfs.append(
                _match_buckets(
                    _explode_wildcard_patterns(probes.filter(is_short)), min_ids
                )
            )
            probes, reference = probes.filter(~is_short), reference.filter(~is_short)
        if max_core_length <= SHORT_CORE:
            return reduce(DataFrame.union, candidate_dfs).distinct()


def _match_buckets(probes: DataFrame, reference: DataFrame) -> DataFrame:
    probe_buckets = probes.select("bucket", F.col("id").alias("probe"))
    return _join_on_bucket(
        probe_buckets, reference.select("bucket", F.col("id").alias("known"))
    ).select("probe", "known")


def _join_on_bucket(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join on ``bucket``. Spark splits skewed buckets unless either side was just grouped by bucket."""
    return left.join(right.hint("merge"), "bucket", how)


def _explode_pairs(pairs: list[tuple[int, ...]]) -> Column:
    return F.inline(F.expr(f"array({', '.join(f'struct{pair}' for pair in pairs)})"))


def _explode_segment_buckets(
    df: DataFrame, length_deltas: list[tuple[int, ...]], separator: str
) -> DataFrame:
    """Emit one row per segment pair and length delta pair, bucketed by the text outside those segments.

    Segment boundaries are computed from the pre-edit length, then shifted by the deltas.
    """
    text = F.col("core")
    first_index = F.col("first")
    second_index = F.col("second")
    first_delta = F.col("first_growth")
    total_delta = first_delta + F.col("second_growth")
    original_length = F.length(text) - total_delta
    shifts = [
        (F.lit(0), 0),
        (first_index, 0),
        (first_index + 1, first_delta),
        (second_index, first_delta),
        (second_index + 1, total_delta),
    ]
    offsets = [
        F.floor(boundary * original_length / SEGMENTS).cast("int") + shift
        for boundary, shift in shifts
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        F.substring(text, start + 1, end - start)
        for start, end in pairwise([*offsets, F.length(text)])
    )
    return (
        df.select(
            "*", _explode_pairs(length_deltas).alias("first_growth", "second_growth")
        )
        .select("*", _explode_pairs(SEGMENT_PAIRS).alias("first", "second"))
        .filter(
            (original_length >= 0)
            & (offsets[1] <= offsets[2])
            & (offsets[3] <= offsets[4])
        )
        .select(
            "id",
            F.concat(first_segment, F.lit(separator), second_segment).alias("core"),
            F.xxhash64(
                "bucket",
                original_length,
                first_index,
                second_index,
                prefix,
                middle,
                suffix,
            ).alias("bucket"),
        )
    )


def _explode_wildcard_patterns(df: DataFrame) -> DataFrame:
    """Emit one row per way to insert or substitute up to two wildcards. Separators are never substituted."""
    core, edit = F.col("core"), F.col("edit")
    position = F.shiftright(edit, 1)
    is_substitution = edit.bitwiseAND(1)
    pattern = F.concat(
        F.left(core, position),
        F.lit(WILDCARD),
        F.substr(core, position + 1 + is_substitution),
    )
    for _ in range(MAX_EDITS):
        df = df.withColumn("edit", F.explode(F.sequence(F.lit(-1), 2 * F.length(core))))
        df = df.filter(
            (edit < 0)
            | (is_substitution == 0)
            | (F.substring(core, position + 1, 1) >= " ")
        )
        df = df.withColumn("core", F.when(edit < 0, core).otherwise(pattern))
    return df.select("id", F.xxhash64("bucket", core).alias("bucket"))
