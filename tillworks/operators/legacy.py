"""Clean the legacy customer export and reconcile it with the shop's accounts.

All steps after ``normalize_headers`` expect the standard column names: name, email, signup_dt, city and segment.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, unix_date, when

from tillworks.distributed.joins import join_aggregate
from tillworks.distributed.ranking import first_per_key
from tillworks.functions.dates import parse_mixed_date
from tillworks.functions.ordering import nulls_last
from tillworks.functions.text import (
    normalize_match_key,
    contains_ignore_case,
    strip_or_null,
    title_case,
)
from tillworks.sources.schemas import LEGACY_HEADERS, get_column_mapping

RAW_COLUMNS = tuple(LEGACY_HEADERS.values())
TEST_MARKER = "test"


def normalize_headers(
    feed: DataFrame, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim column names and rename them. By default, map both legacy header formats to the standard names."""
    names = (
        {**LEGACY_HEADERS, **get_column_mapping("legacy_customers")}
        if names is None
        else names
    )
    return feed.toDF(
        *(names.get(column.strip(), column.strip()) for column in feed.columns)
    )


def is_blank() -> Column:
    return coalesce(*RAW_COLUMNS).isNull()


def is_test_account(marker: str = TEST_MARKER) -> Column:
    """Check whether the name or email contains ``marker``, ignoring case.

    This is a substring match, so a real name such as "Maria Testa" is a false positive.
    """
    return contains_ignore_case("name", marker) | contains_ignore_case("email", marker)


def drop_blank_rows(legacy: DataFrame) -> DataFrame:
    return legacy.filter(~is_blank())


def drop_test_accounts(legacy: DataFrame, marker: str = TEST_MARKER) -> DataFrame:
    return legacy.filter(~is_test_account(marker))


def parse_mixed_dates(legacy: DataFrame) -> DataFrame:
    return legacy.withColumn("signup_date", parse_mixed_date(col("signup_dt")))


def normalize_identity(legacy: DataFrame) -> DataFrame:
    """Add ``name_clean`` in title case and ``email_clean`` in lower case, both trimmed and null if blank."""
    return legacy.withColumns(
        {
            "name_clean": title_case(strip_or_null("name")),
            "email_clean": normalize_match_key("email"),
        }
    )


def clean_rows(legacy: DataFrame) -> DataFrame:
    """Apply all row-level cleaning steps."""
    return normalize_identity(
        parse_mixed_dates(drop_test_accounts(drop_blank_rows(legacy)))
    )


def latest_per_email(prepared: DataFrame, null_date_wins: bool = False) -> DataFrame:
    """Return the latest signup per ``email_clean``, breaking ties deterministically by the smallest raw values."""
    is_null_date = col("signup_date").isNull()
    ordering = nulls_last(
        ~is_null_date if null_date_wins else is_null_date,
        -unix_date("signup_date"),
        *RAW_COLUMNS
    )
    return first_per_key(prepared, ["email_clean"], ordering)


def dedup_latest_by_email(
    prepared: DataFrame, collapse_null_keys: bool = False, null_date_wins: bool = False
) -> DataFrame:
    """Deduplicate by email, keeping the latest signup.

    Rows with a null email are kept as distinct customers, unless ``collapse_null_keys`` groups them under one key.
    Non-null dates take precedence over null dates, unless ``null_date_wins`` is set.
    """
    if collapse_null_keys:
        return latest_per_email(prepared, null_date_wins)
    deduplicated = latest_per_email(
        prepared.filter("email_clean IS NOT NULL"), null_date_wins
    )
    return deduplicated.unionByName(prepared.filter("email_clean IS NULL"))


def clean_legacy_customers(
    legacy: DataFrame, collapse_null_keys: bool = False, null_date_wins: bool = False
) -> DataFrame:
    return dedup_latest_by_email(clean_rows(legacy), collapse_null_keys, null_date_wins)


def unparsed_date_report(legacy: DataFrame) -> DataFrame:
    """Count rows per ``signup_dt`` value that matches no supported date format."""
    unparsed = parse_mixed_dates(legacy).filter("signup_date IS NULL")
    return unparsed.groupBy("signup_dt").agg(count("*").alias("row_count"))


def _filter_named_without_email(legacy: DataFrame) -> DataFrame:
    return normalize_identity(drop_test_accounts(legacy)).filter(
        "email_clean IS NULL AND name_clean IS NOT NULL"
    )


def count_duplicate_names(legacy: DataFrame) -> DataFrame:
    """Return the duplicate names among rows without an email, with their row counts."""
    name_counts = (
        _filter_named_without_email(legacy)
        .groupBy("name_clean")
        .agg(count("*").alias("group_size"))
    )
    return name_counts.filter("group_size > 1")


def flag_name_duplicates(legacy: DataFrame) -> DataFrame:
    """Return the rows without an email that share a name with another such row, without merging them."""
    flagged = join_aggregate(
        _filter_named_without_email(legacy), count_duplicate_names(legacy), "name_clean"
    )
    return flagged.select(
        "name", "signup_dt", "city", "segment", "name_clean", "group_size"
    )


def match_accounts(cleaned_legacy: DataFrame, customers: DataFrame) -> DataFrame:
    """Match cleaned legacy customers to shop accounts by email, excluding rows without one.

    ``match_status`` is "new" for no matching account, "matched" for one and "ambiguous" for several.
    """
    accounts = customers.groupBy(normalize_match_key("email").alias("email_clean")).agg(
        count("*").alias("accounts"),
        F.min("customer_id").alias("customer_id"),
        F.min("signup_date").alias("account_signup_date"),
    )
    status = (
        when(col("accounts") > 1, "ambiguous")
        .when(col("accounts") == 1, "matched")
        .otherwise("new")
    )
    return (
        cleaned_legacy.filter("email_clean IS NOT NULL")
        .join(accounts, "email_clean", "left")
        .select(
            "email_clean",
            col("signup_date").alias("legacy_signup_date"),
            "segment",
            coalesce("accounts", lit(0)).alias("accounts"),
            status.alias("match_status"),
            "customer_id",
            least("signup_date", "account_signup_date").alias("first_seen"),
        )
    )
