"""Start streaming queries with checkpointed state and idempotent sinks."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.session import default_settings, is_local, parallelism
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.tables import Outputs

# Keyword arguments for ``DataStreamWriter.trigger``. By default, a job processes all available data and then stops.
Trigger = Mapping[str, object] | None

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local disk, Spark's default checkpoint file manager spawns several shell commands for each file it commits.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def start(
    writer: DataStreamWriter, outputs: Outputs, name: str, trigger: Trigger = None
) -> StreamingQuery:
    """Start the query, storing its checkpoint alongside its output tables because they must stay in sync."""
    spark = outputs.spark
    writer = writer.option("checkpointLocation", f"{outputs.path}/checkpoints/{name}")
    settings = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(parallelism(spark)),
    }
    with default_settings(
        spark, {**settings, **_LOCAL_SETTINGS} if is_local(spark) else settings
    ):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    outputs: Outputs,
    name: str,
    trigger: Trigger = None,
    output_mode: str = "append",
    store_first: bool = True,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart.

    ``store_first`` materializes the batch, so state is updated exactly once however often ``process_batch`` reads it,
    and ``process_batch`` runs with adaptive query execution, which Spark disables inside stateful streams.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(
                materialize(batch_df, outputs.spark) if store_first else batch_df,
                batch_id,
            )

    return start(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(handle_batch),
        outputs,
        name,
        trigger,
    )
