"""Recommended Spark session settings. They affect performance on skewed data but never change results."""

import math
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_settings_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()

ROWS_PER_TASK = 2**20

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs share many stages; the default codegen cache of 100 classes would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Local inputs are small: split them across all cores, and avoid zeroing a large memory page for every short task.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    merged_settings = {**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    builder = SparkSession.builder.appName("tillworks").config(map=merged_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(_PARTITIONS, spark.conf.get(_PARTITIONS, str(parallelism(spark))))
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def parallelism(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, defaulting to one per core (at least Spark's 200 on a cluster)."""
    configured = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        _PARTITIONS, None
    )
    cores = spark.sparkContext.defaultParallelism
    return int(configured or (cores if is_local(spark) else max(cores, 200)))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count for ``rows`` rows that uses every core and caps each at about ``ROWS_PER_TASK`` rows."""
    return max(parallelism(spark), math.ceil(rows / ROWS_PER_TASK))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set; each is unset when the last context using it exits."""
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _setting_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
