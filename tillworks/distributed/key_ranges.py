"""Range-based data skipping for looking up a small batch of integer keys in a large Parquet table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rint

# Limits on the number of buckets that summarize the keys, and on the number of ranges they are merged into.
_NUM_CELLS = 2**14
_NUM_RANGES = 128
# Each range costs a scan of every Parquet dictionary, so only skip gaps wider than this fraction of the key span.
_MIN_GAP = 2**-11


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by ``key`` so that each written file and page covers a narrow key range."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def near_keys_of(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the ``stored`` rows whose key is in ``batch``, using Parquet predicate pushdown."""
    key_col = col(key).cast("double")
    bucket_width = batch.select(
        greatest((F.max(key_col) - F.min(key_col)) / _NUM_CELLS, lit(1.0))
    ).scalar()
    buckets = (
        batch.withColumn("_cell", rint(key_col / bucket_width))
        .groupBy("_cell")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    bounds = sorted((low, high) for _, low, high in buckets if low is not None)

    gap_widths = {i: bounds[i][0] - bounds[i - 1][1] - 1 for i in range(1, len(bounds))}
    wide_gaps = (
        i
        for i, width in gap_widths.items()
        if width > _MIN_GAP * (bounds[-1][1] - bounds[0][0])
    )
    sorted_gaps = sorted(wide_gaps, key=gap_widths.get, reverse=True)
    splits = sorted({0, *sorted_gaps[: _NUM_RANGES - 1], len(bounds)})
    predicates = [
        f"`{key}` BETWEEN {bounds[start][0]}L AND {bounds[end - 1][1]}L"
        for start, end in zip(splits, splits[1:])
    ]
    return stored.filter(
        " OR ".join(
            [*predicates, f"`{key}` IS NULL" if len(bounds) < len(buckets) else "false"]
        )
    )
