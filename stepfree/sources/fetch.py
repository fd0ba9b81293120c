"""Download the files listed in a DataFrame on the executors."""

import hashlib
import http.client
import urllib.request
import uuid
from collections.abc import Collection, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepfree.functions.text import safe_file_name
from stepfree.storage import files

# URIs come from a publisher's data, so file system schemes are rejected unless the caller allows them.
WEB_SCHEMES = ("http", "https")

TIMEOUT_SECONDS = 300
COPY_CHUNK_BYTES = 1024 * 1024


def land_files(
    links: DataFrame,
    folder: str,
    allowed_schemes: Collection[str] = WEB_SCHEMES,
    *,
    keep_older: bool = False,
) -> DataFrame:
    """Download each row's ``address`` into ``folder``, under a ``file_name`` derived from its ``url``.

    Returns the links with ``file_name``, ``size_bytes`` and ``sha256`` in place of ``address``. Downloads run each
    time that result is evaluated, and a dead link fails the job. Each file is written to a temporary path and renamed
    once complete, so a lost or repeated task leaves exactly one valid copy. With ``keep_older``, files are named by
    checksum, so new content never overwrites an older version.
    """
    spark = links.sparkSession
    target_uri = files.as_uri(spark, folder)
    receipt_schema = StructType.fromDDL(
        "file_name string, size_bytes bigint, sha256 string"
    )

    def download_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(target_uri)
        file_system.create_dir(root)
        for batch in batches:
            for row_index, link in enumerate(
                batch.select(["url", "address", "file_name"]).to_pylist()
            ):
                chunks = read_chunks(link["address"], allowed_schemes)
                try:
                    file_metadata = _write_chunks(
                        chunks,
                        file_system,
                        root,
                        None if keep_older else link["file_name"],
                    )
                except (OSError, ValueError, http.client.HTTPException) as error:
                    raise OSError(f"Could not fetch {link['url']}: {error}") from error
                output_batch = batch.slice(row_index, 1).drop_columns(
                    ["address", "file_name"]
                )
                for name, value in zip(
                    receipt_schema.names, file_metadata, strict=True
                ):
                    output_batch = output_batch.append_column(name, pa.array([value]))
                yield output_batch

    named_links = repartition_across_cores(links).withColumn(
        "file_name", safe_file_name(F.col("url"))
    )
    return named_links.mapInArrow(
        download_files, StructType([*links.drop("address").schema, *receipt_schema])
    )


def repartition_across_cores(links: DataFrame) -> DataFrame:
    """Repartition by ``url`` to the default parallelism, since row size understates the work per link."""
    return links.repartition(links.sparkSession.sparkContext.defaultParallelism, "url")


def read_chunks(uri: str, allowed_schemes: Collection[str]) -> Iterator[bytes]:
    """Yield chunks of bytes from an HTTP(S) URL or any file system that Arrow supports."""
    scheme = urlsplit(uri).scheme
    if scheme not in allowed_schemes:
        raise ValueError(f"only {', '.join(allowed_schemes)} addresses are allowed")
    if scheme in WEB_SCHEMES:
        with urllib.request.urlopen(uri, timeout=TIMEOUT_SECONDS) as response:
            yield from iter(lambda: response.read(COPY_CHUNK_BYTES), b"")
            if response.length:
                raise OSError(f"the connection closed {response.length} bytes early")
    else:
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_stream(path, compression=None) as stream:
            yield from iter(lambda: stream.read(COPY_CHUNK_BYTES), b"")


def _write_chunks(
    chunks: Iterator[bytes], file_system: FileSystem, folder: str, name: str | None
) -> tuple[str, int, str]:
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    size, digest = 0, hashlib.sha256()
    try:
        with file_system.open_output_stream(temp_path) as stream:
            for chunk in chunks:
                size += stream.write(chunk)
                digest.update(chunk)
        name = name or digest.hexdigest()
        file_system.move(temp_path, f"{folder}/{name}")
    finally:
        if file_system.get_file_info(temp_path).type == FileType.File:
            file_system.delete_file(temp_path)
    return name, size, digest.hexdigest()
