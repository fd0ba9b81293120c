"""Equi-joins that handle skewed join keys.

Adaptive query execution doesn't split a skewed join whose other side has just been aggregated. That is the
common pattern here: joining rows to a per-key aggregate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from stepfree.storage.scratch import materialize

# Session settings: the broadcast size threshold for lookup tables, and the target rows per task for a single key.
BROADCAST_BYTES_SETTING = "spark.stepfree.broadcastBytes"
ROWS_PER_SALT_SETTING = "spark.stepfree.rowsPerSalt"
BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 2_000_000

# A materialized table is read with one task per core or one per this many bytes, whichever gives more tasks.
BYTES_PER_TASK = 8 * 1024 * 1024

# Approximate number of rows sampled per salt to estimate key frequencies.
PROBES_PER_SALT = 200

# Maximum number of hot keys for which salt counts are broadcast.
BROADCAST_KEYS = 100_000

# Size in 64-bit words of the bitmap filter for lookup tables too large to broadcast. Must be a power of two.
BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized DataFrame and the metrics observed while computing it."""

    rows: DataFrame
    count: int
    is_small: bool
    metrics: dict


def measured(
    df: DataFrame,
    materialize_func: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> MeasuredTable:
    """Materialize ``df``, collecting its row count, estimated size and any extra ``metrics`` in the same pass."""
    observation = Observation()
    metric_exprs = {
        **metrics,
        "rows": F.count("*"),
        "bytes": F.sum(_estimate_row_bytes(df)),
    }
    materialized = materialize_func(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    observed = observation.get
    size_bytes = observed["bytes"] or 0
    # Coalesce to avoid scheduling a task for each of potentially thousands of nearly empty partitions.
    coalesced = materialized.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            size_bytes // BYTES_PER_TASK,
        )
    )
    return MeasuredTable(
        coalesced,
        observed["rows"],
        size_bytes <= _get_int_setting(df, BROADCAST_BYTES_SETTING, BROADCAST_BYTES),
        observed,
    )


def materialize_and_coalesce(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and coalesce it to a partition count suited to its size."""
    return measured(df).rows


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | MeasuredTable,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a large table to a lookup table whose size isn't known in advance.

    The lookup table is materialized and measured unless it is already a :class:`MeasuredTable`. A small one is
    broadcast to avoid shuffling ``facts``; otherwise the join is salted. ``how`` is inner, left, left_semi or
    left_anti.
    """
    lookup = lookup if isinstance(lookup, MeasuredTable) else measured(lookup)
    if lookup.is_small:
        return _join(facts, F.broadcast(lookup.rows), on, how, nulls_match)
    may_be_skewed = how == "inner" and lookup.count > _get_int_setting(
        facts, ROWS_PER_SALT_SETTING, ROWS_PER_SALT
    )
    return salted_join(
        facts, lookup.rows, on, how, nulls_match=nulls_match, split_right=may_be_skewed
    )


def sparse_left_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join, optimized for when few fact rows have a match.

    For a large lookup table, a bitmap of its key hashes is broadcast. Rows whose bit is unset cannot match and skip
    the shuffle; the rest are joined exactly. The join keys must have the same types on both sides.
    """
    lookup = measured(lookup)
    if lookup.is_small:
        return lookup_join(facts, lookup, on, "left", nulls_match=True)
    word_col = unique_column_name("_word", facts)
    bits_col = unique_column_name("_bits", facts)
    key_hash = F.xxhash64(*on)
    word_index = F.shiftright(key_hash, 6).bitwiseAND(BITMAP_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = materialize(
        lookup.rows.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(bit_mask).alias(bits_col)
        )
    )
    facts_with_bits = facts.withColumn(word_col, word_index).join(
        F.broadcast(bitmap), word_col, "left"
    )
    may_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0
    candidates = materialize_and_coalesce(
        facts_with_bits.filter(may_match).drop(word_col, bits_col)
    )
    joined = lookup_join(candidates, lookup, on, "left", nulls_match=True)
    return joined.unionByName(
        facts_with_bits.filter(~may_match).drop(word_col, bits_col),
        allowMissingColumns=True,
    )


def prefilter(facts: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join ``facts`` before a shuffle to remove rows that a later inner join with ``lookup`` would drop.

    This only helps if the join keys are small enough to broadcast. Otherwise ``facts`` is returned unchanged.
    """
    keys = measured(lookup.select(*on))
    return (
        facts.join(F.broadcast(keys.rows), list(on), "left_semi")
        if keys.is_small
        else facts
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    rows_per_salt: int | None = None,
    split_right: bool = False,
) -> DataFrame:
    """Join with each hot key's left rows distributed across salts and its right rows replicated to every salt.

    ``split_right`` (inner joins only) also salts the right side's hot keys. Salts are derived from row content, so
    they are deterministic across task retries.
    """
    rows_per_salt = rows_per_salt or _get_int_setting(
        left, ROWS_PER_SALT_SETTING, ROWS_PER_SALT
    )
    right_hot_keys = (
        _estimate_hot_keys(right, on, rows_per_salt) if split_right else None
    )
    salt_cols = [unique_column_name("_salt", left, right)]
    left, right = _apply_salts(
        left,
        right,
        on,
        _estimate_hot_keys(left, on, rows_per_salt),
        rows_per_salt,
        salt_cols[-1],
    )
    if right_hot_keys and right_hot_keys.count:
        salt_cols.append(unique_column_name("_salt", left, right))
        right, left = _apply_salts(
            right, left, on, right_hot_keys, rows_per_salt, salt_cols[-1]
        )
    # Force a sort-merge join: the planner sizes an exploded table by its source and could broadcast it however large.
    return _join(left, right.hint("merge"), [*on, *salt_cols], how, nulls_match).drop(
        *salt_cols
    )


def _estimate_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_salt: int
) -> MeasuredTable:
    """Estimate each hot key's salt count from a sample. Sampling error affects only the balance of the join."""
    samples_per_salt = min(rows_per_salt, PROBES_PER_SALT)
    sampled_keys = df.select(*on).sample(
        fraction=samples_per_salt / rows_per_salt, seed=0
    )
    salt_counts = sampled_keys.groupBy(*on).agg(
        F.ceil(F.count("*") / samples_per_salt).alias("_salts")
    )
    # Materialize so both sides see the same salt counts, even if a stage is retried.
    return measured(salt_counts.filter(F.col("_salts") > 1))


def _apply_salts(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    hot: MeasuredTable,
    rows_per_salt: int,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``skewed_df`` row one of its key's salts, and copy each ``replicated_df`` row to all of them."""
    hashable_cols = [
        F.col(f"`{column}`")
        for column, dtype in skewed_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt_counts = hot.rows.withColumnRenamed("_salts", name)

    def with_salt_count(df: DataFrame) -> DataFrame:
        if hot.count <= BROADCAST_KEYS:
            return null_safe_join(df, F.broadcast(salt_counts), on, "left")
        # Too many hot keys to broadcast: use a salted join with a higher threshold, which has far fewer hot keys.
        return salted_join(
            df,
            salt_counts,
            on,
            "left",
            nulls_match=True,
            rows_per_salt=100 * rows_per_salt,
        )

    num_salts = F.coalesce(name, F.lit(1)).cast("bigint")
    return (
        with_salt_count(skewed_df).withColumn(
            name, F.pmod(F.xxhash64(*hashable_cols), num_salts)
        ),
        with_salt_count(replicated_df).withColumn(
            name, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    return (
        null_safe_join(left, right, on, how)
        if nulls_match
        else left.join(right, list(on), how)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: eight bytes per value, plus variable-length data."""
    sizes = (
        _estimate_value_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    )
    return sum(sizes, F.lit(8).cast("bigint"))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            16,
        )
    if isinstance(kind, ArrayType) and isinstance(
        element_bytes := _estimate_value_bytes(value[0], kind.elementType), int
    ):
        return 24 + element_bytes * F.coalesce(F.array_size(value), F.lit(0)).cast(
            "bigint"
        )
    if isinstance(kind, StringType | BinaryType) or not isinstance(kind, AtomicType):
        return 8 + F.coalesce(F.octet_length(value.cast("string")), F.lit(0)).cast(
            "bigint"
        )
    return 8


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
