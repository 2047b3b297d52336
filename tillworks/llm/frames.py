"""Run vectorized functions over size-bounded slices of texts and join the results back to their rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

SLICE_BYTES = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row memory overhead, which applies even when the text is empty.
_BYTES_PER_ROW = 512


def iter_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices. A slice may exceed ``limit`` bytes by less than the size of its last row."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. Texts fill the 64 MB default, and a task holds several off-heap."""
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "16m"))


def make_slice_mapper(
    spark: SparkSession,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator],
    limit: int = SLICE_BYTES,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator]:
    """Wrap ``func`` so it receives a task's batches in slices with about ``limit`` bytes of ``text``."""
    _limit_batch_size(spark)
    return lambda batches: func(
        batch[rows] for batch in batches for rows in iter_slices(batch["text"], limit)
    )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``mapInArrow`` over slices with about ``limit`` bytes of ``text``."""
    return df.mapInArrow(make_slice_mapper(df.sparkSession, func, limit), schema)


def map_texts(
    make_mapper: Callable[[], Callable[..., dict]],
    schema: str,
    *extra_cols: Column | str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Compute a struct column from ``text`` and ``extra_cols``, one slice at a time.

    ``make_mapper`` runs once per task and returns a function that maps a slice's Arrow arrays to named result arrays.
    """

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = None
        for batch in batches:
            mapper = mapper or make_mapper()
            for rows in iter_slices(batch.field(0), limit):
                results = mapper(*batch[rows].flatten())
                yield pa.StructArray.from_arrays(list(results.values()), list(results))

    _limit_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not inline it into filters and evaluate it twice.
    return compute.asNondeterministic()(
        struct(text_or_empty().alias("text"), *extra_cols)
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a join key that handles null or duplicate ids. Rows with the same id and text share a key and a result."""
    return struct("doc_id", xxhash64(text_or_empty())).cast(
        "struct<doc_id: long, variant: long>"
    )


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name longer than any in ``dfs``, so it cannot collide."""
    return "_" * (1 + max(len(column) for df in dfs for column in df.columns))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, overwriting any with the same names."""
    temp_col = unused_column_name(df)
    packed = df.withColumn(temp_col, struct_col)
    return packed.withColumns(
        {
            field: col(temp_col)[field]
            for field in packed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``df``, matching ``key`` to its first column and adding its remaining columns.

    ``results`` must have one row per key and be materialized, so adaptive query execution can split skewed keys.
    """
    key_col = unused_column_name(df, results)
    packed = results.select(
        col(results.columns[0]).alias(key_col),
        struct(*results.columns[1:]).alias(f"{key_col}_"),
    )
    joined = df.withColumn(key_col, key).join(packed, key_col, "left")
    return with_struct_fields(joined, col(f"{key_col}_")).drop(key_col, f"{key_col}_")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per key in ``keys``, a materialized table of ``row`` (the ``row_key``) and its ``copies`` count.

    The choice among duplicate rows is deterministic. The aggregation is skipped if there are no duplicates.
    """
    keyed_docs = docs.select(row_key().alias("row"), struct("*").alias("columns"))
    unique_keys, duplicate_keys = (
        keys.filter(condition).select("row")
        for condition in ("copies = 1", "copies > 1")
    )
    selected = keyed_docs.join(unique_keys, "row", "left_semi")
    if not duplicate_keys.isEmpty():
        first_row = min_by("columns", to_json(col("columns").dropFields("text"))).alias(
            "columns"
        )
        selected = (
            keyed_docs.groupBy("row")
            .agg(first_row)
            .join(unique_keys.union(duplicate_keys), "row")
        )
    return selected.select("columns.*")
