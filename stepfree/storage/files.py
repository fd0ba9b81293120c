"""File system operations that the DataFrame API lacks, for any URI that Spark can read."""

import re
import string
import uuid
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(root: str, *parts: str) -> str:
    """Append path components to the path or URI ``root``."""
    return "/".join([str(root).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    file_system, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path}.{uuid.uuid4().hex}.part")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Could not create {path}; is another job writing there?")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def literally(path: str) -> str:
    """Escape the glob characters in ``path`` so that Spark's readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder recursively. Use only on a uniquely named path that the caller has just created."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.delete(hadoop_path, True):
        raise OSError(f"Could not remove {path}")


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme, as Spark formats it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a percent-encoded URI, so code outside the JVM resolves the same location as Spark."""
    file_system, hadoop_path = _resolve(spark, path)
    return quote(
        file_system.makeQualified(hadoop_path).toUri().toString(),
        safe=string.punctuation,
    )


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
