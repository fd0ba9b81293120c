"""Runner for streaming queries that use the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stepfree.storage.lake import Lake


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    lake: Lake,
    name: str,
    output_mode: str = "append",
) -> None:
    """Resume from the checkpoint called ``name``, process all available data, then stop.

    ``process_batch`` receives each micro-batch and its batch ID. A batch may be replayed after a crash.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    query = (
        writer.option("checkpointLocation", lake.metadata("checkpoints", name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
