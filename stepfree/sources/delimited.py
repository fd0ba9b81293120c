"""Read tab-separated members of ZIP archives, each with its own header and encoding.

Python only decompresses a member and splits it into blocks of complete records; Spark parses the fields. If the text
is skewed toward a few tasks, or any task has more than it can sort in memory, the blocks are repartitioned first.
"""

import codecs
import io
import math
import re
from collections.abc import Iterator, Sequence
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepfree.operators.joins import lookup_join, measured
from stepfree.sources.archives import content_column, open_archive
from stepfree.sources.tables import LOCATION

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "None")

# A field may start with a quoted section, which can contain tabs, line breaks and doubled quotes.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED_TEXT}"?)?[^\t\n]*+'
RECORDS = re.compile(rf"(?:\A|\n)({FIELD}(?:\t{FIELD})*)")

BLOCK_CHARS = 16 * 1024 * 1024

# During a sort, a record takes about ten times the size of its raw text.
TEXT_BYTES_PER_TASK = 16 * 1024 * 1024


def read_blocks(
    downloads: DataFrame, members: DataFrame, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Extract only the given members from the downloaded archives, as blocks of records.

    ``members`` has the ``MEMBER_COLUMNS`` of an archive inspection. Each block keeps its member's other columns and
    ``member_no``, and adds the ``header`` names, its ``records`` as text and the ``first_record_no``. The header line
    is record 0, so every member has at least one block and one record.

    The member list is joined to the archives as a lookup, so each archive is extracted by the task that scans it.
    """
    member_cols = [
        name for name in members.columns if name not in (LOCATION, "task", "size_bytes")
    ]
    # Each collected list is bounded by the number of entries in its archive.
    aggregates = F.collect_list(F.struct(*member_cols)).alias("members"), F.sum(
        "size_bytes"
    ).alias("size_bytes")
    lookup = measured(members.groupBy(LOCATION, "task").agg(*aggregates))
    content_col = content_column(downloads)
    archives = lookup_join(
        downloads.select(LOCATION, content_col), lookup, [LOCATION]
    ).select(content_col, "members")
    block_schema = StructType.fromDDL(
        "header string, first_record_no bigint, records array<string>"
    )
    schema = block_schema.add("member", archives.schema["members"].dataType.elementType)

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, member_list in zip(
                batch[content_col], batch["members"], strict=True
            ):
                yield from _unpack(archive.as_py(), member_list.values, block_chars)

    blocks = archives.mapInArrow(extract_blocks, schema).select(
        "member.*", "header", "first_record_no", "records"
    )
    if num_partitions := _get_repartition_count(lookup.rows):
        # Shuffle size understates the work per block, so an explicit count stops Spark from coalescing partitions.
        blocks = blocks.repartition(
            num_partitions, "download_id", "member_no", "first_record_no"
        )
    return blocks.withColumn("header", split_fields(F.col("header")))


def split_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with its ``record_no``, unquoted ``fields`` and header ``width``."""
    exploded = F.posexplode("records").alias("_place", "_record")
    records = blocks.withColumn("width", F.array_size("header")).select("*", exploded)
    columns = {
        "record_no": F.col("first_record_no") + F.col("_place"),
        "fields": split_fields(F.col("_record")),
    }
    return records.withColumns(columns).drop(
        "header", "first_record_no", "records", "_place", "_record"
    )


def parse_named_columns(blocks: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode blocks like :func:`split_records`, with a column for each of ``names``, matched by upper-case header.

    A column is null if it is missing from the file or the record, or if it contains a null token. The map
    ``other_fields`` holds the file's extra columns, and ``surplus_fields`` counts the fields beyond the header's
    width. Record 0 has the file's ``header`` and no values.
    """
    header = F.col("header")

    def is_requested(name: Column, position: Column) -> Column:
        return name.isin([known.upper() for known in names]) & (
            F.array_position(header, name) == position + 1
        )

    def describe_extra_column(name: Column, index: Column) -> Column:
        label = F.when(F.array_position(header, name) == index + 1, name).otherwise(
            F.concat_ws("#", name, index + 1)
        )
        return F.when(
            ~is_requested(name, index),
            F.struct(label.alias("label"), index.alias("place")),
        )

    # Resolve header positions once per block, before exploding its records.
    positions = F.array(
        *(F.array_position(header, name.upper()).cast("int") - 1 for name in names)
    )
    extra_columns = F.array_compact(F.transform(header, describe_extra_column))
    records = split_records(
        blocks.withColumns({"_places": positions, "_further": extra_columns})
    )
    is_header = F.col("record_no") == 0

    def get_value(position: Column) -> Column:
        return F.when(~is_header, replace_null_token(F.get("fields", position)))

    entries = F.transform(
        "_further", lambda column: F.struct(column["label"], get_value(column["place"]))
    )
    columns = {
        name: get_value(F.col("_places")[index]) for index, name in enumerate(names)
    }
    columns["other_fields"] = F.map_from_entries(entries)
    columns["surplus_fields"] = F.greatest(
        F.array_size("fields") - F.col("width"), F.lit(0)
    )
    columns["header"] = F.when(is_header, F.col("fields"))
    return records.withColumns(columns).drop("fields", "_places", "_further")


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, f'^"({QUOTED_TEXT})"?', "$1")
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit("\t"), record), F.lit(rf"\t({FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(record, "\t")
    )


def replace_null_token(field: Column) -> Column:
    """Return the field, or null if it is a null token."""
    return F.when(~field.isin(*NULL_TOKENS), field)


def _get_repartition_count(archives: DataFrame) -> int | None:
    """Return a partition count if any scan task has more than twice the target text size, otherwise None."""
    spark = archives.sparkSession
    task_sizes = archives.groupBy("task").agg(F.sum("size_bytes").alias("size_bytes"))
    max_bytes, total_bytes = task_sizes.agg(
        F.max("size_bytes"), F.sum("size_bytes")
    ).first()
    if not total_bytes or max_bytes <= 2 * min(
        total_bytes / spark.sparkContext.defaultParallelism, TEXT_BYTES_PER_TASK
    ):
        return None
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_bytes / TEXT_BYTES_PER_TASK),
    )


def _unpack(
    content: bytes | str, members: pa.StructArray, block_chars: int
) -> Iterator[pa.RecordBatch]:
    with open_archive(content) as archive:
        for index, member in enumerate(members.to_pylist()):
            stream = archive.open(archive.infolist()[member["member_no"]])
            if stream.peek(len(codecs.BOM_UTF8)).startswith(codecs.BOM_UTF8):
                stream.read(len(codecs.BOM_UTF8))
            with io.TextIOWrapper(
                stream, member["encoding"], errors="replace", newline=""
            ) as text:
                header, record_no = None, 0
                for records in _iter_record_blocks(text, block_chars):
                    header = header or records[0]
                    block = {
                        "header": pa.array([header], pa.string()),
                        "first_record_no": pa.array([record_no], pa.int64()),
                        "records": pa.array([records], pa.list_(pa.string())),
                        "member": members.slice(index, 1),
                    }
                    yield pa.record_batch(block)
                    record_no += len(records)


def _iter_record_blocks(text: IO[str], block_chars: int) -> Iterator[list[str | None]]:
    """Yield blocks of non-empty records. A file with no records yields one null record as its header."""
    remainder, is_empty = "", True
    chunk = text.read(block_chars)
    while chunk:
        # Grow the read size with the partial record, so even a very long one is rescanned only a few times.
        buffer = remainder + chunk
        chunk = text.read(max(block_chars, len(remainder)))
        lines = RECORDS.findall(buffer) if '"' in buffer else buffer.split("\n")
        remainder = lines.pop() if chunk else ""
        if records := [record for line in lines if (record := line.removesuffix("\r"))]:
            is_empty = False
            yield records
    if is_empty:
        yield [None]
