"""Read Parquet period files with schema drift between files.

Spark's reader can't merge a column that is a string in one file and numeric in another, so files in a folder
are grouped by schema and scanned per group. A file stored as an ``object_key`` and ``payload`` row can't go through
that reader, and is parsed by the task that holds the row.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import starmap

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from stepfree.functions.numbers import number_text
from stepfree.storage import files
from stepfree.storage.writers import create_empty_df

COLUMN_PROFILE_SCHEMA = """
    object_key string, column_no bigint, column_name string, column_type string, row_count bigint, missing_values bigint
"""

# Spark's names for the Arrow types that period files use.
TYPE_NAMES = {
    "string": "string",
    "large_string": "string",
    "string_view": "string",
    "int64": "bigint",
    "double": "double",
}

# Exceptions that the Parquet reader raises for a truncated or corrupt file.
PARQUET_ERRORS = (pa.ArrowException, OSError, UnicodeDecodeError)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the Parquet files under ``root``, with their ``path``, ``uri`` and relative path as ``object_key``."""
    listing = spark.read.load(
        root, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return listing.select(
        "path",
        F.col("_metadata.file_path").alias("uri"),
        _relative_object_key(spark, root),
    )


def scan_as_text(listing: DataFrame, root: str, names: Sequence[str]) -> DataFrame:
    """Read the files from :func:`list_files` like :func:`read_as_text`, but with Spark's native Parquet reader.

    Schema discovery reads only the footers. Files with the same schema for these columns are then scanned together,
    so they are split and pruned like any table. As with any scan, the file list is part of the query plan.
    """
    spark = listing.sparkSession

    @F.arrow_udf("string")
    def read_schemas(uris: pa.Array) -> pa.Array:
        return pa.array(
            [_read_schema_json(uri, names) for uri in uris.to_pylist()], pa.string()
        )

    def scan_group(schema_json: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(schema_json))
        exprs = dict.fromkeys(names, F.lit(None))
        for field in schema:
            column = F.col(field.name)
            is_float = isinstance(field.dataType, DoubleType | FloatType)
            exprs[field.name] = (
                number_text(column.cast("double")) if is_float else column
            )
        df = spark.read.schema(schema).parquet(
            *map(files.literally, paths), recursiveFileLookup=True
        )
        key_cols = _relative_object_key(spark, root), (
            F.col("_metadata.row_index") + 1
        ).alias("record_no")
        return df.select(
            *key_cols,
            *(expr.cast("string").alias(name) for name, expr in exprs.items()),
        )

    schema_groups = (
        listing.groupBy(read_schemas("uri")).agg(F.collect_list("path")).collect()
    )
    output_schema = ", ".join(
        ["object_key string", "record_no bigint", *(f"{name} string" for name in names)]
    )
    return reduce(
        DataFrame.unionByName,
        starmap(scan_group, schema_groups),
        create_empty_df(spark, output_schema),
    )


def read_as_text(objects: DataFrame, names: Sequence[str]) -> DataFrame:
    """Union the rows of all objects, with each of ``names`` as a string and the row's ``record_no`` in its file.

    Column names are matched case-insensitively, and missing columns are null. An object that isn't valid Parquet
    fails the job.
    """

    def read_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, payload in _iter_objects(batches):
            try:
                yield from _read_rows(key, pq.ParquetFile(payload), names)
            except PARQUET_ERRORS as error:
                raise ValueError(
                    f"{key} is not a valid Parquet file: {error}"
                ) from error

    ddl = ", ".join(f"{name}_text string, {name}_number double" for name in names)
    df = objects.select("object_key", "payload").mapInArrow(
        read_objects, f"object_key string, record_no bigint, {ddl}"
    )
    string_cols = (
        F.coalesce(f"{name}_text", number_text(F.col(f"{name}_number"))).alias(name)
        for name in names
    )
    return df.select("object_key", "record_no", *string_cols)


def describe_columns(objects: DataFrame) -> DataFrame:
    """Profile each valid Parquet object: one row per column, with its type and its count of nulls and NaNs."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(COLUMN_PROFILE_SCHEMA))

    def profile_objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, payload in _iter_objects(batches):
            try:
                profiles = _profile_file_columns(key, pq.ParquetFile(payload))
            except PARQUET_ERRORS:
                continue
            yield pa.RecordBatch.from_pylist(profiles, arrow_schema)

    return objects.select("object_key", "payload").mapInArrow(
        profile_objects, COLUMN_PROFILE_SCHEMA
    )


def _relative_object_key(spark: SparkSession, root: str) -> Column:
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return F.substr(
        path, F.lit(len(files.join(files.absolute(spark, root), "")) + 1)
    ).alias("object_key")


def _read_schema_json(uri: str, names: Sequence[str]) -> str:
    """Return the Spark schema, as JSON, of the columns in ``names`` that the file contains."""
    file_system, path = FileSystem.from_uri(uri)
    try:
        file_types = {
            field.name.lower(): field.type
            for field in pq.read_schema(path, filesystem=file_system)
        }
    except PARQUET_ERRORS as error:
        raise ValueError(f"{uri} is not a valid Parquet file: {error}") from error
    selected_types = {
        name: file_types[name]
        for name in names
        if file_types.get(name, pa.null()) != pa.null()
    }
    return from_arrow_schema(pa.schema(selected_types)).json()


def _iter_objects(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.BufferReader]]:
    for batch in batches:
        for key, payload in zip(batch["object_key"], batch["payload"], strict=True):
            yield key.as_py(), pa.BufferReader(payload.as_buffer())


def _read_rows(
    key: str, file: pq.ParquetFile, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    # If column names differ only in case, the upper-case one is inserted last and takes precedence.
    name_map = {
        stored_name.lower(): stored_name
        for stored_name in sorted(file.schema_arrow.names, reverse=True)
    }
    offset = 0
    for batch in file.iter_batches(use_threads=False):
        size = batch.num_rows
        columns = {
            "object_key": pa.repeat(key, size),
            "record_no": pa.arange(offset + 1, offset + size + 1),
        }
        for name in names:
            values = batch[name_map[name]] if name in name_map else pa.nulls(size)
            text, number = (
                (pa.nulls(size), values)
                if pa.types.is_floating(values.type)
                else (values, pa.nulls(size))
            )
            columns |= {
                f"{name}_text": text.cast(pa.string()),
                f"{name}_number": number.cast(pa.float64()),
            }
        yield pa.record_batch(columns)
        offset += size


def _profile_file_columns(key: str, file: pq.ParquetFile) -> list[dict]:
    profiles = [
        {
            "object_key": key,
            "column_no": column_no,
            "column_name": field.name,
            "column_type": _type_name(field.type),
            "row_count": file.metadata.num_rows,
            "missing_values": 0,
        }
        for column_no, field in enumerate(file.schema_arrow, start=1)
    ]
    for batch in file.iter_batches(use_threads=False):
        for profile, values in zip(profiles, batch.columns, strict=True):
            profile["missing_values"] += pc.is_null(values, nan_is_null=True).true_count
    return profiles


def _type_name(arrow_type: pa.DataType) -> str:
    value_type = (
        arrow_type.value_type if pa.types.is_dictionary(arrow_type) else arrow_type
    )
    return TYPE_NAMES.get(str(value_type), "other")
