"""Raw data ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.distributed.concurrency import map_concurrently, run_concurrently
from tillworks.operators import cleaning, quality
from tillworks.plans.views import Source, Views
from tillworks.sources import deliveries
from tillworks.sources.schemas import BATCH_INPUTS
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.tables import Outputs


def extract_source_tables(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest the eight batch inputs with their declared schemas, and report row and null counts per column.

    A missing table or column fails the job before anything is written. NaN becomes null; other values are unchanged.
    """
    shop = Views(spark, source).require(BATCH_INPUTS)
    outputs = Outputs(spark, output_dir)
    landed_tables = map_concurrently(
        spark,
        lambda name: outputs.publish(name, cleaning.nans_to_nulls(shop.table(name))),
        BATCH_INPUTS,
    )
    return quality.missing_value_profile(dict(zip(BATCH_INPUTS, landed_tables)))


def _land_table(
    outputs: Outputs, name: str, parsed_feed: deliveries.ParsedFeed
) -> DataFrame:
    records, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.publish(name, parsed_feed.records.drop("exported_at")),
        lambda: outputs.publish(f"{name}_quarantine", parsed_feed.rejects),
    )
    return records


@scratch_scope()
def read_legacy_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse the legacy customer CSV feed into a table, and quarantine malformed files and records."""
    parsed_feed = deliveries.parse_legacy_feed(Views(spark, source).feed_files)
    return _land_table(Outputs(spark, output_dir), "legacy_feed", parsed_feed)


@scratch_scope()
def read_catalog_feed(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse the supplier CSV feed into a typed table, and quarantine malformed files and records."""
    parsed_feed = deliveries.parse_catalog_feed(Views(spark, source).feed_files)
    return _land_table(Outputs(spark, output_dir), "catalog_feed", parsed_feed)
