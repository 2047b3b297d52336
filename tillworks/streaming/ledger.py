"""Store stream history in an append-only Parquet table instead of Spark's state store.

With unbounded lateness, the state is the full history. The state store reads and writes it one row at a time;
a table allows bulk appends and columnar scans, pruned to the key ranges present in each micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import StreamingQuery

from tillworks.distributed.key_ranges import near_keys_of
from tillworks.session import estimate_num_partitions
from tillworks.sources.tables import KeyedTable, Outputs
from tillworks.streaming.runner import Trigger, for_each_batch

_MAX_BROADCAST_KEYS = 100_000


def merge_increments(
    stream_df: DataFrame,
    key: str,
    compute_increments: Callable[[DataFrame, int], DataFrame],
    table: KeyedTable,
    outputs: Outputs,
    name: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each micro-batch to the ledger and upsert the result of ``compute_increments`` into ``table``.

    ``compute_increments`` receives ledger rows, with the current batch flagged ``is_new``, and a suggested partition
    count. The rows cover the full history of every integer ``key`` in the batch, and may include other keys.
    """
    ledger = outputs.table(f"{name}_ledger")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.append(
            batch_df.withColumn(
                "batch", lit(batch_id).cast("long")
            ).sortWithinPartitions(key),
            batch_id,
        )
        history_df = (
            ledger.read().withColumn("is_new", col("batch") == batch_id).drop("batch")
        )
        batch_keys = history_df.filter("is_new").select(key)
        pruned_df = near_keys_of(history_df, batch_keys, key)
        if batch_keys.count() <= _MAX_BROADCAST_KEYS:
            pruned_df = pruned_df.join(broadcast(batch_keys), key, "left_semi")
        table.merge(
            compute_increments(
                pruned_df, estimate_num_partitions(outputs.spark, pruned_df.count())
            ),
            batch_id,
        )

    return for_each_batch(
        stream_df, process_batch, outputs, name, trigger, store_first=False
    )
