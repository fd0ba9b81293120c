"""Task sizing helpers that scale the task count with input size to keep per-task memory bounded.

Spark sizes tasks by compressed bytes. A validation row takes about 6 bytes in Parquet but about 200 in a sort
or a hash table, so a default-sized task either needs gigabytes of memory or spills to disk.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from stepfree.operators.joins import ROWS_PER_SALT, ROWS_PER_SALT_SETTING
from stepfree.session import overridden

PARQUET_BYTES_PER_TASK = 8 * 1024 * 1024
SHUFFLE_BYTES_PER_TASK = 16 * 1024 * 1024
SMALL_FILES_PER_TASK = 256

# Several salt buckets of a hot key may hash to the same partition, so each must be much smaller than a partition.
HOT_ROWS_PER_PIECE = 100_000

# Each chained window operator buffers its own sorted copy of the task's rows.
WINDOW_ROWS_PER_TASK = 250_000


def limit_task_size(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily tune scan and shuffle sizes for the input files of ``df``, keeping stricter session settings."""
    spark = df.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": PARQUET_BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": PARQUET_BYTES_PER_TASK
        // SMALL_FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
    }
    settings = {
        name: min(limit, parse_bytes(spark.conf.get(name)))
        for name, limit in limits.items()
    }
    rows_per_salt = int(spark.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT)))
    settings[ROWS_PER_SALT_SETTING] = min(rows_per_salt, HOT_ROWS_PER_PIECE)

    # A restarted streaming query restores the first setting from its checkpoint, but not the second.
    shuffle_key = "spark.sql.shuffle.partitions"
    aqe_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = math.ceil(_file_bytes(df) / PARQUET_BYTES_PER_TASK)
    if num_partitions > int(
        spark.conf.get(aqe_key, None) or spark.conf.get(shuffle_key)
    ):
        settings |= {shuffle_key: num_partitions, aqe_key: num_partitions}
    return overridden(spark, settings)


def partition_for_windows(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table by ``key`` for chained window functions, scaling partitions with its row count."""
    num_partitions = math.ceil(df.count() / WINDOW_ROWS_PER_TASK)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), key
    )


def _file_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files that ``df`` scans, using Spark's existing file listing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    return sum(
        node.relation().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )
