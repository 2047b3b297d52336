"""Parse CSV feeds delivered as one string per file, each with its own header.

Spark's CSV reader requires files on disk with a common column order. These feeds meet neither requirement, so records
and fields are extracted in the JVM with two regular expressions, and each file's columns are resolved by name.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    format_string,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    transform,
    trim,
    when,
)

from tillworks.functions.text import strip
from tillworks.sources.schemas import CATALOG_HEADERS, LEGACY_HEADERS, NULL_TOKENS
from tillworks.sources.scratch import materialize

# RFC 4180. Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_WHOLE_NUMBER = r"\A *-?\d+ *\z"
_DECIMAL_NUMBER = r"\A *-?\d+(\.\d+)? *\z"
_CATALOG_NUMBERS = {
    "product_id": (_WHOLE_NUMBER, "bigint"),
    "catalog_price": (_DECIMAL_NUMBER, "double"),
    "catalog_cost": (_DECIMAL_NUMBER, "decimal(12,2)"),
    "stock_units": (_WHOLE_NUMBER, "int"),
}


class ParsedFeed(NamedTuple):
    """``records`` include ``file_id`` and ``exported_at``; ``rejects`` are ``(file_id, record_no, reason, text)``."""

    records: DataFrame
    rejects: DataFrame


def _split_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unquoted = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)


def null_if_token(value: Column) -> Column:
    return when(~value.isin(*NULL_TOKENS), value)


def _header_error(headers: Mapping[str, str]) -> Column:
    header = col("header")
    invalid_headers = F.filter(
        lit(list(headers)),
        lambda name: size(header) - size(array_remove(header, name)) != 1,
    )
    return (
        when(col("content").isNull(), "no content")
        .when(header.isNull(), "no header")
        .when(
            size(invalid_headers) > 0,
            concat(
                lit("header missing or repeated: "), array_join(invalid_headers, ", ")
            ),
        )
    )


def _split_records(feed_files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Explode files into records with the header's ``width`` and column ``positions``; invalid files yield one row."""
    raw_records = regexp_extract_all(
        regexp_replace("content", _BYTE_ORDER_MARK, ""), lit(_RECORD), 0
    )
    header = transform(
        _split_fields(get("texts", 0)), lambda name: strip(_unquote(name))
    )
    return (
        feed_files.withColumn("texts", raw_records)
        .withColumn("header", header)
        .select(
            "file_id",
            "exported_at",
            "texts",
            _header_error(headers).alias("file_problem"),
            size("header").alias("width"),
            array(
                *(array_position("header", name).cast("int") - 1 for name in headers)
            ).alias("positions"),
        )
        .selectExpr(
            "* EXCEPT (texts)",
            "posexplode(IF(file_problem IS NULL, texts, array(get(texts, 0)))) AS (record_no, text)",
        )
        .filter("record_no > 0 OR file_problem IS NOT NULL")
    )


def parse_feed_files(feed_files: DataFrame, headers: Mapping[str, str]) -> ParsedFeed:
    """Parse files into records with the string columns mapped in ``headers``; other columns are ignored.

    A file with a missing or duplicate required header is rejected entirely, as record 0. Records with the wrong field
    count are rejected individually.
    """
    # Rebalance so the records of a very large file are distributed across tasks before being split into fields.
    split_df = (
        _split_records(feed_files, headers)
        .hint("rebalance")
        .withColumn("fields", _split_fields(col("text")))
    )
    num_fields = size("fields")
    field_count_error = when(
        num_fields != col("width"),
        format_string("%d fields for %d headers", num_fields, "width"),
    )
    reason = coalesce("file_problem", field_count_error)
    raw_values = [
        get("fields", get("positions", index)).alias(name)
        for index, name in enumerate(headers.values())
    ]
    parsed_df = materialize(
        split_df.select(
            "file_id",
            "exported_at",
            "record_no",
            reason.alias("reason"),
            when(reason.isNotNull(), col("text")).alias("text"),
            *raw_values,
        )
    )
    values = [
        null_if_token(_unquote(col(name))).alias(name) for name in headers.values()
    ]
    return ParsedFeed(
        parsed_df.filter("reason IS NULL").select("file_id", "exported_at", *values),
        parsed_df.filter("reason IS NOT NULL").select(
            "file_id", "record_no", "reason", "text"
        ),
    )


def cast_catalog_numbers(records: DataFrame) -> DataFrame:
    """Cast the numeric columns. Malformed or out-of-range values become null and are counted in ``bad_values``."""

    def parse_number(name: str, pattern: str, data_type: str) -> Column:
        value = when(col(name).rlike(pattern), trim(name).try_cast(data_type))
        return (
            when(F.abs(value) != float("inf"), value)
            if data_type == "double"
            else value
        )

    numeric_columns = {
        name: parse_number(name, pattern, data_type)
        for name, (pattern, data_type) in _CATALOG_NUMBERS.items()
    }
    invalid_count = sum(
        (col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in numeric_columns.items()
    )
    return records.withColumns({**numeric_columns, "bad_values": invalid_count})


def parse_legacy_feed(feed_files: DataFrame) -> ParsedFeed:
    return parse_feed_files(feed_files.filter("feed = 'legacy'"), LEGACY_HEADERS)


def parse_catalog_feed(feed_files: DataFrame) -> ParsedFeed:
    records, rejects = parse_feed_files(
        feed_files.filter("feed = 'catalog'"), CATALOG_HEADERS
    )
    return ParsedFeed(cast_catalog_numbers(records), rejects)
