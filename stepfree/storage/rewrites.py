"""Crash-safe read-modify-write updates of table partitions.

Replacing a partition takes two file operations. A job that crashes between them cannot be retried, because
the old rows it depends on are gone. New data is therefore written first to a write-ahead journal inside the
table directory. The next update completes any pending replacement from the journal before reading the table.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stepfree.storage import files
from stepfree.storage.lake import TablePartition
from stepfree.storage.writers import read_or_empty, replace_slice

# Table readers ignore paths whose names start with an underscore.
JOURNAL_DIR = "_journal"
COMPLETE_MARKER = "_COMPLETE"
PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class Journal:
    """Write-ahead journal that stages rows in ``folder`` until ``publish``, which must be idempotent, commits them."""

    folder: str
    publish: Callable[[DataFrame], object]

    def write_through(self, rows: DataFrame) -> None:
        """Write the rows to a new journal entry, publish them from it, then delete the entry."""
        spark = rows.sparkSession
        entry_path = files.join(self.folder, uuid.uuid4().hex)
        rows.write.parquet(entry_path)
        files.touch(spark, files.join(entry_path, COMPLETE_MARKER))
        self.publish(spark.read.parquet(entry_path))
        # Delete the marker first so that a partially deleted entry is never treated as complete.
        files.remove(spark, files.join(entry_path, COMPLETE_MARKER))
        files.remove(spark, entry_path)

    def recover(self, spark: SparkSession) -> None:
        """Replay any complete entry left by a crashed run. The entry is retained and marked as published."""
        for marker_path in files.glob_paths(
            spark, files.join(self.folder, "*", COMPLETE_MARKER)
        ):
            entry_path = marker_path.removesuffix(COMPLETE_MARKER)
            if not files.exists(spark, files.join(entry_path, PUBLISHED_MARKER)):
                self.publish(spark.read.parquet(entry_path))
                files.touch(spark, files.join(entry_path, PUBLISHED_MARKER))


def read_committed_partition(
    spark: SparkSession, target: TablePartition, schema: StructType | str
) -> DataFrame:
    """Recover and read a partition maintained by :func:`rewrite_partition`; empty if it was never written."""
    _get_journal(target).recover(spark)
    return read_or_empty(spark, target.path, schema)


def rewrite_partition(df: DataFrame, target: TablePartition) -> None:
    """Overwrite a partition with rows derived from :func:`read_committed_partition`."""
    if target.exists(df.sparkSession):
        _get_journal(target).write_through(df)
    else:
        replace_slice(df, target)


def _get_journal(target: TablePartition) -> Journal:
    return Journal(
        files.join(target.table, JOURNAL_DIR, str(target.value)),
        lambda rows: replace_slice(rows, target),
    )
