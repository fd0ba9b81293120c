"""Read tables of ZIP archives: list manifest URLs, find the latest downloads and inspect archive contents.

Spark has no ZIP data source, so tasks open the archives in Python. Members are streamed rather than
fully loaded into memory.
"""

import codecs
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from stepfree.operators.dedup import last_per_key
from stepfree.sources.tables import LOCATION

# Downloads are ordered by fetch time, then by id.
DOWNLOAD_ORDER = ["fetched_at", "download_id"]
HTTP_OK = 200

# Columns needed to locate and extract an archive member.
MEMBER_COLUMNS = [LOCATION, "task", "member_no", "size_bytes", "encoding"]

READ_CHUNK_BYTES = 1024 * 1024
CONTENTS_SCHEMA = "damage string, members array<struct<member_no int, member_name string, size_bytes bigint, encoding string>>"

# Exceptions the ZIP reader raises for a truncated, corrupt, encrypted or unsupported archive.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def archive_url() -> Column:
    """Return the archive URL of a manifest row, or null if it has none."""
    return F.col("reseau_ferre.url").alias("url")


def get_manifest_urls(manifest: DataFrame) -> DataFrame:
    """Return the distinct non-null ``url`` values in the manifest."""
    return manifest.select(archive_url()).dropna().distinct()


def get_latest_download_ids(downloads: DataFrame) -> DataFrame:
    """Return the latest ``download_id`` for each URL without reading any payloads."""
    return last_per_key(downloads, ["url"], DOWNLOAD_ORDER, ["download_id"])


def deduplicate_downloads(downloads: DataFrame) -> DataFrame:
    """Keep one row per ``download_id``, since a download may be logged more than once."""
    return downloads.dropDuplicates(["download_id"])


def content_column(downloads: DataFrame) -> str:
    """Return the archive column name: ``payload`` for inline bytes, or ``address`` for URIs of files of any size."""
    return "payload" if "payload" in downloads.columns else "address"


@contextmanager
def open_archive(content: bytes | str) -> Iterator[zipfile.ZipFile]:
    """Open a ZIP archive from bytes or a file URI. For a file, only the required byte ranges are read."""
    if isinstance(content, bytes):
        stream = io.BytesIO(content)
    else:
        file_system, path = FileSystem.from_uri(content)
        stream = file_system.open_input_file(path)
    with stream, zipfile.ZipFile(stream) as archive:
        yield archive


def inspect_archives(downloads: DataFrame) -> DataFrame:
    """Return one row per download, replacing its content with ``members`` and adding the ``task`` that read it.

    Every member is decompressed and its checksum verified. An unreadable download has no members, and
    ``problem`` gives the reason.
    """
    status = F.col("http_status")
    content_col = content_column(downloads)
    archives = downloads.withColumn(
        content_col, F.when(status == HTTP_OK, F.col(content_col))
    )
    archives = archives.withColumn("task", F.spark_partition_id())
    contents_field = StructField("contents", StructType.fromDDL(CONTENTS_SCHEMA))
    arrow_type = to_arrow_type(contents_field.dataType)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.array(
                [_inspect_archive(archive.as_py()) for archive in batch[content_col]],
                arrow_type,
            )
            yield batch.drop_columns(content_col).append_column("contents", results)

    # Deduplicate after inspection to avoid shuffling payloads.
    inspected = deduplicate_downloads(
        archives.mapInArrow(
            inspect_batches,
            StructType([*archives.drop(content_col).schema, contents_field]),
        )
    )
    http_error = F.concat(
        F.lit("HTTP status "), F.coalesce(status.cast("string"), F.lit("missing"))
    )
    error_message = F.when(status == HTTP_OK, F.col("contents.damage")).otherwise(
        http_error
    )
    return inspected.withColumns(
        {"problem": error_message, "members": F.col("contents.members")}
    ).drop("contents")


def explode_archive_members(inspected: DataFrame) -> DataFrame:
    """Return one row per archive member of each readable download."""
    return inspected.select(*DOWNLOAD_ORDER, LOCATION, "task", F.inline("members"))


def _inspect_archive(content: bytes | str | None) -> dict:
    if content is None:
        return {"damage": "no payload"}
    try:
        with open_archive(content) as archive:
            members = []
            for member_no, member in enumerate(archive.infolist()):
                with archive.open(member) as stream:
                    members.append(
                        (
                            member_no,
                            member.filename,
                            member.file_size,
                            _detect_encoding(stream),
                        )
                    )
    except FileNotFoundError:
        return {"damage": "the file is missing"}
    except ZIP_ERRORS as error:
        return {"damage": f"not an intact ZIP archive ({error})"}
    return {"members": members}


def _detect_encoding(stream: IO[bytes]) -> str:
    """Consume the whole stream and return UTF-16 if it has a little-endian BOM, else UTF-8 if valid, else Latin-1."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    chunk = stream.read(READ_CHUNK_BYTES)
    encoding = "UTF-16" if chunk.startswith(codecs.BOM_UTF16_LE) else "UTF-8"
    while chunk:
        next_chunk = stream.read(READ_CHUNK_BYTES)
        if encoding == "UTF-8":
            try:
                decoder.decode(chunk, final=not next_chunk)
            except UnicodeDecodeError:
                encoding = "Latin-1"
        chunk = next_chunk
    return encoding
