"""Read input tables as streaming DataFrames."""

import math
import time

from pyspark.sql import Column, DataFrame, SparkSession

from tillworks.functions.ordering import nulls_last
from tillworks.session import parallelism
from tillworks.sources.files import Location, UniqueFolder
from tillworks.sources.schemas import schema_ddl
from tillworks.sources.shop import Shop, table_path
from tillworks.sources.tables import ROWS_PER_FILE, Outputs, Table

REPLAY_BATCHES = 3
MAX_BATCH_BYTES = 64 * 2**30

# By default Spark ignores files more than a week older than the newest one, but late files must always be processed.
_MAX_FILE_AGE = "36500d"


class _ReplayFiles(Table):
    """Staged replay files. Spark tracks files by name and sorts by mtime, so skip compaction and set ordered mtimes."""

    max_appends = math.inf

    def _write(self, df: DataFrame, partition_by: str | None = None) -> UniqueFolder:
        change_dir = super()._write(df, partition_by)
        for mtime_ms, name in enumerate(
            (change_dir / "new").names(), start=int(time.time() * 1000)
        ):
            (change_dir / f"new/{name}").stamp(mtime_ms)
        return change_dir


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(path)


def _batch_bytes(source_dir: Location, num_batches: int, max_bytes: int) -> int:
    """Return the byte limit per batch, slightly above an even split because batches contain only whole files."""
    return min(int(source_dir.size() / (num_batches - 0.5)) + 1, max_bytes)


def read_stream(
    spark: SparkSession, path: str, table: str, bytes_per_batch: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the declared schema of ``table``."""
    return _read_parquet_stream(spark, str(path), schema_ddl(table), bytes_per_batch)


def _stage_replay_files(
    data_dir: str, table: str, outputs: Outputs, num_batches: int
) -> Location:
    """Append the unstaged rows of a single-file table to the job's replay directory and return its location."""
    source_df = Shop.from_parquet(outputs.spark, data_dir).require([table]).table(table)
    staging = _ReplayFiles(outputs.spark, f"{outputs.path}/replay/{table}")
    new_df = source_df.exceptAll(staging.read()) if staging.exists() else source_df
    new_row_count = new_df.count()
    if new_row_count or not staging.exists():
        staging.rows_per_file = min(
            math.ceil(new_row_count / num_batches), ROWS_PER_FILE
        )
        staging.append(new_df)
    return staging.location


def replay(
    data_dir: str,
    table: str,
    outputs: Outputs,
    num_batches: int = REPLAY_BATCHES,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table to backfill a streaming job, in about ``num_batches`` batches of at most ``max_bytes``.

    A directory is read in place, each file once. Spark cannot stream a single file, so it is first split into part
    files in the job's output directory. Later runs pick up new data, even if the source path has changed.
    """
    source = Location(outputs.spark, table_path(data_dir, table))
    if not source.is_folder():
        source = _stage_replay_files(data_dir, table, outputs, num_batches)
    # A glob lets a checkpoint resume with another directory, but partition discovery needs the plain directory path.
    path = source.path if source.has("*=*") else f"{source.path}/*"
    return read_stream(
        outputs.spark, path, table, _batch_bytes(source, num_batches, max_bytes)
    )


def arrival_order() -> Column:
    return nulls_last("arrived_at", "order_item_id")


def replay_arrivals(
    shop: Shop,
    outputs: Outputs,
    num_batches: int = REPLAY_BATCHES,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay order lines with their ``arrived_at`` timestamps as a stream whose batches follow ``arrival_order``.

    Lines added in a later run are streamed after all lines from previous runs.
    """
    staging = _ReplayFiles(outputs.spark, f"{outputs.path}/replay/arrived_order_items")
    new_df = (
        shop.order_items.join(staging.read(), "order_item_id", "left_anti")
        if staging.exists()
        else shop.order_items
    )
    if not (staging.exists() and new_df.isEmpty()):
        arrivals_df = new_df.join(shop.arrivals, "order_item_id", "left")
        partitioned_df = arrivals_df.repartitionByRange(
            num_batches * math.ceil(parallelism(outputs.spark) / num_batches),
            arrival_order(),
        )
        staging.append(partitioned_df)
    schema = f"{schema_ddl('order_items')}, arrived_at timestamp_ntz"
    return _read_parquet_stream(
        outputs.spark,
        staging.location.path,
        schema,
        _batch_bytes(staging.location, num_batches, max_bytes),
    )
