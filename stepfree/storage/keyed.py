"""A merge-on-read Parquet table whose upsert cost scales with the size of the change rather than the table.

Each upsert adds a sorted segment, and readers deduplicate the segments to one row per key. The most recent segments
are compacted into the new one as long as they aren't much larger than it, so both the segment count and the write
amplification grow only logarithmically with the table's size.

A numbered commit lists the active segments. A new segment is written to a slot that no active segment occupies, so a
job that fails at any point leaves the last commit intact.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepfree.operators.dedup import last_per_key
from stepfree.operators.joins import lookup_join, measured
from stepfree.storage import files
from stepfree.storage.lake import TablePartition
from stepfree.storage.writers import create_empty_df, replace_slice

# Each segment is more than this many times as large as the next newer one.
GROWTH_FACTOR = 4

# Column holding the number of the commit that upserted a row.
COMMIT_MARKER = "_commit"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one row per ``keys``. Rows are sorted by key, enabling data skipping on the first key.

    ``resolve`` deduplicates rows to one per key. If its result is independent of input order, upserts may be reordered
    and replayed. By default, the latest upsert takes precedence.
    """

    path: str
    schema: str
    keys: Sequence[str]
    resolve: Callable[[DataFrame], DataFrame] | None = None

    def upsert(self, changes: DataFrame, row_count: int | None = None) -> int:
        """Upsert ``changes`` and return the number of rows written.

        If ``row_count`` is given, the changes are read twice instead of materialized, and shuffled only once.
        """
        spark = changes.sparkSession
        commit_no, segments = self._last_commit(spark)
        changes = changes.withColumn(COMMIT_MARKER, F.lit(commit_no + 1).cast("bigint"))
        if row_count is None:
            materialized = measured(self._resolved(changes))
            changes = materialized.rows
            row_count = materialized.count
        if not row_count:
            return 0
        slot = min(
            set(range(len(segments) + 1)) - {segment["slot"] for segment in segments}
        )
        segments_to_compact = []
        while segments and segments[-1]["rows"] <= GROWTH_FACTOR * row_count:
            segments_to_compact.append(segments.pop())
            row_count += segments_to_compact[-1]["rows"]
        rows = self._rows_of(spark, segments_to_compact).unionByName(
            changes.select(*self._stored_schema().names)
        )
        # Range partitioning co-locates rows with the same key, so one shuffle covers both deduplication and sorting.
        sorted_df = self._resolved(
            rows.repartitionByRange(*self.keys)
        ).sortWithinPartitions(*self.keys)
        rows_written = replace_slice(sorted_df, self._segment(slot)).rows
        manifest = json.dumps([*segments, {"slot": slot, "rows": rows_written}])
        files.write_text(
            spark,
            files.join(self.path, "_commits", f"{commit_no + 1:012d}.json"),
            manifest,
        )
        return rows_written

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been upserted."""
        return self._resolved(self._rows_of(spark, self._last_commit(spark)[1])).drop(
            COMMIT_MARKER
        )

    def read_groups(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df``, whose columns must be the leading keys, without nulls."""
        spark = keys_df.sparkSession
        first_key = self.keys[0]
        groups = measured(
            keys_df.distinct(), lowest=F.min(first_key), highest=F.max(first_key)
        )
        stored_df = self._rows_of(spark, self._last_commit(spark)[1])
        in_range_df = stored_df.filter(
            F.col(first_key).between(
                groups.metrics["lowest"], groups.metrics["highest"]
            )
        )
        return self._resolved(
            lookup_join(in_range_df, groups, keys_df.columns, "left_semi")
        ).drop(COMMIT_MARKER)

    def aggregate_groups(self, keys_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute one row of ``aggregates`` for each group returned by :meth:`read_groups`."""
        spark = keys_df.sparkSession
        keys = keys_df.columns
        segments = self._last_commit(spark)[1]
        if len(segments) > 1:
            return self.read_groups(keys_df).groupBy(*keys).agg(*aggregates)
        # A single segment is already deduplicated and sorted, so each group aggregates to one row before the shuffle.
        groups = self._rows_of(spark, segments).groupBy(*keys).agg(*aggregates)
        return groups.join(keys_df.hint("merge"), keys, "left_semi")

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(
            self.schema if self.resolve else f"{self.schema}, {COMMIT_MARKER} bigint"
        )

    def _resolved(self, rows: DataFrame) -> DataFrame:
        names = self._stored_schema().names
        if self.resolve:
            return self.resolve(rows).select(*names)
        return last_per_key(
            rows,
            self.keys,
            [COMMIT_MARKER],
            [name for name in names if name not in self.keys],
        ).select(*names)

    def _rows_of(self, spark: SparkSession, segments: list[dict]) -> DataFrame:
        schema = self._stored_schema()
        paths = [self._segment(segment["slot"]).path for segment in segments]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def _segment(self, slot: int) -> TablePartition:
        return TablePartition(files.join(self.path, "_segments"), "slot", slot)

    def _last_commit(self, spark: SparkSession) -> tuple[int, list[dict]]:
        """Return the latest commit's number and its segments, oldest first."""
        commits = sorted(
            files.glob_paths(spark, files.join(self.path, "_commits", "*.json"))
        )
        return len(commits), (
            json.loads(files.read_text(spark, commits[-1])) if commits else []
        )
