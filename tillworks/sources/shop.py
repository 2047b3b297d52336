"""Load the shop's raw input tables as lazy DataFrames conformed to their declared schemas."""

import datetime
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillworks.sources.schemas import BATCH_INPUTS, INPUT_COLUMNS


class MissingInputError(Exception):
    """An input table or one of its declared columns does not exist."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    Missing columns are not filled with nulls, so a job fails if and only if it needs one.
    """
    actual_types = dict(df.dtypes)
    expected_types = INPUT_COLUMNS[table]
    if df.dtypes == list(expected_types.items()):
        return df

    def cast_column(name: str, data_type: str) -> Column:
        if actual_types[name] == "timestamp":
            # A plain cast would shift the timestamp into the session time zone.
            return expr(
                f"timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ '1970-01-01')"
            ).cast(data_type)
        return col(name).cast(data_type)

    return df.select(
        [
            cast_column(name, dtype).alias(name)
            for name, dtype in expected_types.items()
            if name in actual_types
        ]
    )


class Shop:
    """The input tables of one shop, each loaded on first access.

    ``origins`` lists the source paths of the batch inputs, if any; a restart checks that they have not changed.
    """

    def __init__(self, loader: Callable[[str], DataFrame], origins: Sequence[str] = ()):
        self.origins = origins
        self._load = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Shop":
        def load_table(table: str) -> DataFrame:
            try:
                return spark.read.parquet(table_path(data_dir, table))
            except AnalysisException as error:
                if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    raise MissingInputError(f"missing table {table}") from error
                raise

        return cls(load_table, [table_path(data_dir, table) for table in BATCH_INPUTS])

    @classmethod
    def from_frames(cls, dataframes: Mapping[str, DataFrame]) -> "Shop":
        """Create a shop from DataFrames loaded from any other source, such as a metastore or JDBC."""

        def load_table(table: str) -> DataFrame:
            if table not in dataframes:
                raise MissingInputError(f"missing table {table}")
            return dataframes[table]

        return cls(load_table)

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = conform_to_schema(self._load(name), name)
        return self._opened[name]

    def has(self, name: str) -> bool:
        with suppress(MissingInputError):
            self.table(name)
        return name in self._opened

    def replacing(self, **overrides: DataFrame) -> "Shop":
        return Shop(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def as_of(self, cutoff_date: datetime.date) -> "Shop":
        """Return a snapshot excluding orders (and their lines), reviews and sessions dated after ``cutoff_date``."""

        def is_after_cutoff(column: str) -> Column:
            return expr(f"coalesce(date({column}) > DATE '{cutoff_date}', false)")

        return self.replacing(
            shop_orders=self.orders.filter(~is_after_cutoff("order_date")),
            order_items=self.order_items.join(
                self.orders.filter(is_after_cutoff("order_date")),
                "order_id",
                "left_anti",
            ),
            reviews=self.reviews.filter(~is_after_cutoff("review_date")),
            web_sessions=self.sessions.filter(~is_after_cutoff("session_date")),
        )

    def require(self, tables: Iterable[str]) -> "Shop":
        """Validate ``tables``, raising a single error that lists every missing table and column."""
        errors = []
        for table in tables:
            try:
                columns = self.table(table).columns
            except MissingInputError as error:
                errors.append(str(error))
            else:
                errors += [
                    f"missing column {table}.{name}"
                    for name in INPUT_COLUMNS[table]
                    if name not in columns
                ]
        if errors:
            raise MissingInputError("; ".join(errors))
        return self

    def register_views(self) -> None:
        """Register each available input table as a temporary view of the same name."""
        for table in filter(self.has, INPUT_COLUMNS):
            self.table(table).createOrReplaceTempView(table)

    customers = property(lambda self: self.table("customers"))
    products = property(lambda self: self.table("products"))
    orders = property(lambda self: self.table("shop_orders"))
    order_items = property(lambda self: self.table("order_items"))
    reviews = property(lambda self: self.table("reviews"))
    sessions = property(lambda self: self.table("web_sessions"))
    legacy_customers = property(lambda self: self.table("legacy_customers"))
    catalog = property(lambda self: self.table("supplier_catalog"))
    order_updates = property(lambda self: self.table("order_updates"))
    feed_files = property(lambda self: self.table("feed_files"))
    arrivals = property(lambda self: self.table("order_item_arrivals"))
