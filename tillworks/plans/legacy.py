"""Jobs that process the legacy customer export."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import identity, legacy
from tillworks.plans.views import Source, Views
from tillworks.sources.tables import Outputs


def normalize_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the legacy export with standardized column names."""
    return Views(spark, source).legacy


def parse_mixed_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Add ``signup_date`` to the legacy export, parsed from any of its four date formats."""
    return legacy.parse_mixed_dates(Views(spark, source).legacy)


def drop_blank_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Drop legacy rows in which every column is null."""
    return legacy.drop_blank_rows(Views(spark, source).legacy)


def drop_test_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Drop legacy rows whose name or email contains "test"."""
    return legacy.drop_test_accounts(Views(spark, source).legacy)


def normalize_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Add trimmed, title-cased names and trimmed, lowercased emails to the legacy export."""
    return legacy.normalize_identity(Views(spark, source).legacy)


def dedup_latest_by_email(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the full legacy export, including test accounts, keeping the latest signup per email."""
    return legacy.dedup_latest_by_email(
        legacy.normalize_identity(parse_mixed_dates(spark, source))
    )


def clean_legacy_customers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Drop blank and test rows from the legacy export, normalize it, and write the latest row per email."""
    cleaned_df = legacy.clean_legacy_customers(Views(spark, source).legacy)
    return Outputs(spark, output_dir).publish("clean_legacy_customers", cleaned_df)


def unparsed_date_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each signup date that cannot be parsed with any known format."""
    return legacy.unparsed_date_report(Views(spark, source).legacy)


def legacy_name_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Flag legacy customers with no email and a duplicate name for manual review."""
    return legacy.flag_name_duplicates(Views(spark, source).legacy)


def legacy_similar_names(spark: SparkSession, source: Source) -> DataFrame:
    """Fuzzy-match legacy names within each city and return the pairs for manual review."""
    return identity.similar_names(Views(spark, source).legacy)


def legacy_customer_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match legacy customers to existing accounts by email and identify those still to be migrated."""
    views = Views(spark, source)
    return legacy.match_accounts(
        legacy.clean_legacy_customers(views.legacy), views.customers
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve accounts and legacy rows into identities by matching transitively on email or on name and city."""
    views = Views(spark, source)
    return identity.identity_groups(views.customers, views.legacy)
