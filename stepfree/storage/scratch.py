"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from stepfree.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SINGLE_MACHINE = re.compile(r"local(\[.*\])?")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not SINGLE_MACHINE.fullmatch(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="stepfree-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return files.join(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the scratch directory, truncating its lineage. The data survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back. Use instead of :func:`materialize` in iterative jobs.

    A checkpoint retains the optimizer's size estimate. Joins multiply these estimates, so after a dozen or so
    iterations they have so many digits that query planning takes minutes. A Parquet table reports its actual size.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
