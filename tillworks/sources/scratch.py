"""Materialize intermediate tables in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from tillworks.session import default_settings, is_local
from tillworks.sources.files import UniqueFolder

_scope_folders: ContextVar[list[UniqueFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_frames: WeakSet[DataFrame] = WeakSet()

# Shuffle files are not needed once a step is materialized; by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without and gets a temporary one."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillworks-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    return UniqueFolder(
        spark,
        f"{get_checkpoint_dir(spark)}/tillworks-{spark.sparkContext.applicationId}",
        prefix,
    )


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``frame`` to Parquet and read it back using ``spark``, which defaults to the DataFrame's own session.

    This truncates the lineage, lets consumers prune columns independently, and gives the optimizer accurate size
    statistics. Already materialized DataFrames are returned unchanged. ``compact`` trades write time for smaller files.
    """
    if frame in _materialized_frames:
        return frame
    spark = spark or frame.sparkSession
    folder = new_scratch_folder(spark, "step")
    scratch_folders = _scope_folders.get()
    if scratch_folders is not None:
        scratch_folders.append(folder)
    frame.write.parquet(folder.path, compression="zstd" if compact else None)
    materialized_df = spark.read.schema(frame.schema).parquet(folder.path)
    _materialized_frames.add(materialized_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Results must be written or collected before then."""
    scratch_folders: list[UniqueFolder] = []
    token = _scope_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate tables and shuffle files."""
    outer_context = copy_context()
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), scratch_scope():
        return outer_context.run(materialize, build_df().select("*"))
