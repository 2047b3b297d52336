"""Load a ``Shop`` from a SQLite database file and two CSV exports instead of Parquet tables."""

import logging
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from contextvars import copy_context
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillworks.session import parallelism
from tillworks.sources.deliveries import ParsedFeed, null_if_token, cast_catalog_numbers
from tillworks.sources.files import Location
from tillworks.sources.schemas import FEED_HEADERS, INPUT_COLUMNS, get_column_mapping
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import MissingInputError, Shop, conform_to_schema
from tillworks.sources.tables import Outputs

# Input tables that have a different name in the SQLite database.
DATABASE_NAMES = {"shop_orders": "orders"}

_FETCH_SIZE = 10_000

_log = logging.getLogger(__name__)


def read_csv_feed(spark: SparkSession, path: str, feed: str) -> ParsedFeed:
    """Read a ``legacy_customers`` or ``supplier_catalog`` CSV export into that input's schema.

    ``path`` is a file or a directory of files with the same header. Header order and surrounding whitespace are
    ignored. Records with the wrong field count are returned as rejects ``(reason, text)``. Non-numeric values in
    numeric columns become null and are counted in the catalog's ``bad_values``.

    Files are read in parallel splits unless they contain quoted newlines, in which case the records are repartitioned
    after parsing.
    """
    if not Location(spark, path).exists():
        raise MissingInputError(f"missing table {feed}")
    has_unbalanced_quotes = expr(
        """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    )
    is_multiline = (
        not spark.read.text(str(path)).filter(has_unbalanced_quotes).isEmpty()
    )
    options = {
        "header": True,
        "multiLine": is_multiline,
        "escape": '"',
        "enforceSchema": False,
    }
    schema = spark.read.csv(str(path), **options).schema
    actual_headers = [header.strip() for header in schema.names]
    invalid_headers = [
        header for header in FEED_HEADERS[feed] if actual_headers.count(header) != 1
    ]
    if invalid_headers:
        raise MissingInputError(
            "; ".join(f"missing column {feed}.{header}" for header in invalid_headers)
        )

    raw_df = spark.read.csv(
        str(path),
        schema.add("_unfit", "string"),
        columnNameOfCorruptRecord="_unfit",
        **options,
    )
    renamed_df = raw_df.toDF(
        *(f"field_{index}" for index in range(len(actual_headers))), "text"
    )
    # Spark only validates the field count when every column is read, so materialize before any column pruning.
    parsed_df = materialize(
        renamed_df.repartition(parallelism(spark)) if is_multiline else renamed_df
    )
    fields = [
        null_if_token(parsed_df[actual_headers.index(header)]).alias(name)
        for header, name in FEED_HEADERS[feed].items()
    ]
    records = parsed_df.filter("text IS NULL").select(fields)
    typed_df = cast_catalog_numbers(records) if feed == "supplier_catalog" else records
    return ParsedFeed(
        typed_df.withColumnsRenamed(
            {
                canonical_name: name
                for name, canonical_name in get_column_mapping(feed).items()
            }
        ),
        parsed_df.filter("text IS NOT NULL").select(
            lit(f"not {len(actual_headers)} fields").alias("reason"), "text"
        ),
    )


def read_sqlite_table(
    spark: SparkSession, database: str, table: str, splits: int | None = None
) -> DataFrame:
    """Read a SQLite table with one rowid range per task. The database file must be accessible to every executor."""
    source_table = DATABASE_NAMES.get(table, table)
    database_uri = f"{Path(database).resolve().as_uri()}?mode=ro"
    with closing(sqlite3.connect(database_uri, uri=True)) as connection:
        source_columns = [
            column
            for (column,) in connection.execute(
                "SELECT name FROM pragma_table_info(?)", [source_table]
            )
        ]
        columns = [name for name in INPUT_COLUMNS[table] if name in source_columns]
        if not columns:
            raise MissingInputError(f"missing table {table}")
        (min_rowid,) = connection.execute(
            f"SELECT coalesce(min(rowid), 0) FROM {source_table}"
        ).fetchone()
        (max_rowid,) = connection.execute(
            f"SELECT coalesce(max(rowid), 0) FROM {source_table}"
        ).fetchone()

    stride = (max_rowid - min_rowid) // (
        splits or spark.sparkContext.defaultParallelism
    ) + 1
    range_starts = range(min_rowid, max_rowid + 1, stride)
    query = (
        f"SELECT {', '.join(columns)} FROM {source_table} WHERE rowid BETWEEN ? AND ?"
    )

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(sqlite3.connect(database_uri, uri=True)) as task_connection:
            for start in (
                range_starts[split]
                for batch in batches
                for split in batch["id"].to_pylist()
            ):
                cursor = task_connection.execute(
                    query, [start, min(start + stride - 1, max_rowid)]
                )
                while rows := cursor.fetchmany(_FETCH_SIZE):
                    # SQLite is dynamically typed, so pass values as strings and let Spark cast them.
                    string_columns = [
                        [None if value is None else str(value) for value in column]
                        for column in zip(*rows)
                    ]
                    yield pa.record_batch(
                        [pa.array(column, pa.string()) for column in string_columns],
                        names=columns,
                    )

    schema = ", ".join(f"{name} string" for name in columns)
    return conform_to_schema(
        spark.range(len(range_starts), numPartitions=len(range_starts)).mapInArrow(
            read_ranges, schema
        ),
        table,
    )


def load_shop_from_exports(
    spark: SparkSession,
    database: str,
    legacy_csv: str,
    catalog_csv: str,
    quarantine_dir: str | None = None,
) -> Shop:
    """Build a ``Shop`` backed by the SQLite database and CSV exports.

    When a feed is first read, its malformed records are written to ``<input>_quarantine`` in ``quarantine_dir``.
    """
    feed_paths = {"legacy_customers": legacy_csv, "supplier_catalog": catalog_csv}
    quarantine = Outputs(spark, quarantine_dir)
    creation_context = copy_context()

    def load_table(table: str) -> DataFrame:
        if table not in feed_paths:
            return read_sqlite_table(spark, database, table)
        # Shop caches loaded tables, so they must outlive the scratch scope of the job that first requests them.
        records, rejects = creation_context.copy().run(
            read_csv_feed, spark, feed_paths[table], table
        )
        if not quarantine.publish(f"{table}_quarantine", rejects).isEmpty():
            _log.warning(
                "Malformed records of %s are in %s/%s_quarantine.",
                feed_paths[table],
                quarantine.path,
                table,
            )
        return records

    return Shop(
        load_table,
        [f"file://{Path(database).resolve()}", str(legacy_csv), str(catalog_csv)],
    )
