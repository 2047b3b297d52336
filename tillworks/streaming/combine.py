"""Map-side pre-aggregation to reduce key skew before stateful operators.

Streaming deduplication and joins shuffle every row by key with no partial aggregation, and cannot follow an aggregation
without a watermark. These helpers aggregate within each Arrow record batch, with no state and no shuffle, so a hot key
that accounts for a third of the input sends only one row in thousands to its task.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_aggregate(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str] | None = None
) -> DataFrame:
    """Aggregate each Arrow batch by ``keys``; ``aggregations`` maps each non-key column to ``"sum"`` or ``"min"``."""
    keys, aggregations = list(keys), dict(aggregations or {})
    output_cols = keys + [
        f"{column}_{agg_func}" for column, agg_func in aggregations.items()
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(list(aggregations.items()))
            )
            yield from aggregated.select(output_cols).rename_columns(
                batch.schema.names
            ).cast(batch.schema).to_batches()

    projected_df = df.select(*keys, *aggregations)
    return projected_df.mapInArrow(aggregate_batches, projected_df.schema)


def first_seen(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str] | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, emitting each key in its first micro-batch no matter how late its duplicates arrive."""
    return pre_aggregate(df, keys, aggregations).dropDuplicates(list(keys))
