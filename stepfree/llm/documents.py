"""Shared helpers for document DataFrames: sanitizing text, building document keys and adding result columns."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stepfree.operators.joins import lookup_join, unique_column_name

# Approximate bytes of text a Python worker processes at a time. Bounds the size of its temporary arrays.
SLICE_BYTES = 2 * 1024 * 1024

KEY_TYPE = "struct<unnamed: boolean, id: bigint, text_hash: bigint>"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a compact, null-free key that identifies a document and sorts in document order."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a document key."""
    return F.when(~key["unnamed"], key["id"])


def join_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Left join ``findings`` (one value per ``doc`` key) as the column ``name``, null for unmatched documents."""
    join_key = unique_column_name("_doc", docs)
    return lookup_join(
        docs.withColumn(join_key, document_key()),
        findings.toDF(join_key, name),
        [join_key],
        "left",
    ).drop(join_key)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if it is used repeatedly or inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string, binary or list array into slices of about ``SLICE_BYTES``. Individual values are never split."""
    sizes = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    cumulative_sizes = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(cumulative_sizes // SLICE_BYTES, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(values)])
    )


def with_arrow_columns(
    df: DataFrame, schema: str, func: Callable[..., Mapping], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of the inputs, one slice at a time.

    Only the inputs are serialized to Python. Slices are sized by the first input, so it should be the largest.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    @F.arrow_udf(result_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0]):
                values = func(*(column[row_slice] for column in columns))
                yield pa.record_batch(values, schema=arrow_schema).to_struct_array()

    input_struct = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    passthrough_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in result_schema.names
    ]
    # Wrap the UDF in a generator so that a downstream filter on the result can't make Spark evaluate it twice.
    return df.select(
        *passthrough_cols, F.inline(F.array(compute_columns(input_struct)))
    )


def map_groups(
    df: DataFrame, key: str, sort_cols: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow batches of complete groups, each sorted by ``sort_cols``. Group size must be bounded.

    ``key`` must be a bigint column. ``func`` receives a batch and its group boundaries, and yields result columns.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            keys = batch[key].to_numpy()
            bounds = np.concatenate(
                [[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]
            )
            for columns in func(batch, bounds):
                yield pa.record_batch(columns, schema=arrow_schema)

    return (
        repartition_fixed(df, key)
        .sortWithinPartitions(key, *sort_cols)
        .mapInArrow(process_partition, schema)
    )


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count. AQE would otherwise coalesce by size, ignoring per-row cost."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches of complete groups by buffering each batch's last group, which may continue in the next batch."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
