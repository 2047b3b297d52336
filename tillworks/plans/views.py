"""Intermediate DataFrames shared across jobs."""

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.distributed.joins import HotKeys
from tillworks.operators import (
    cleaning,
    forecasting,
    insights,
    inventory,
    legacy,
    lines,
    segmentation,
    timeseries,
)
from tillworks.operators.reports import ACTIVE_SINCE
from tillworks.operators.similarity import purchase_matrix
from tillworks.sources.scratch import materialize
from tillworks.sources.shop import Shop
from tillworks.sources.tables import Outputs

Source = str | Shop


@dataclass(frozen=True)
class Parameters:
    """Business parameters for the batch pipeline."""

    # Number of months to forecast.
    horizon: int = 2
    # Number of products in the stockout risk ranking.
    top_n: int = 5
    # Minimum number of visitors required to report conversion for a device and country.
    min_customers: int = 20
    # Start of the three-quarter activity window; an active customer has ordered in each quarter.
    active_since: datetime.date = ACTIVE_SINCE

    def __post_init__(self) -> None:
        if min(self.horizon, self.top_n) < 1 or self.min_customers < 0:
            raise ValueError(
                f"horizon and top_n must be positive, and min_customers not negative: {self}"
            )


class Views(Shop):
    """A ``Shop`` with derived views, computed from the raw inputs unless overridden by saved outputs."""

    def __init__(
        self, spark: SparkSession, source: Source, parameters: Parameters | None = None
    ):
        shop = source if isinstance(source, Shop) else Shop.from_parquet(spark, source)
        super().__init__(shop.table, shop.origins)
        self.parameters = parameters or (
            shop.parameters if isinstance(shop, Views) else Parameters()
        )

    def share(self, *view_names: str) -> "Views":
        """Materialize the named views in order, so a job can reuse them without recomputation."""
        for name in view_names:
            setattr(self, name, materialize(getattr(self, name), compact=True))
        return self

    def share_lines(self) -> "Views":
        """Materialize the deduplicated line items joined to their orders, for reuse across analyses."""
        self.lines = materialize(
            self.lines.drop("order_item_id", "unit_price", "discount", "is_return"),
            compact=True,
        )
        self.sales = lines.sales_from_lines(self.lines)
        return self

    def use_saved(self, outputs: Outputs, *tables: str) -> "Views":
        """Load views from the output tables of upstream jobs, restoring amounts to exact decimals."""
        monetary_decimal = col("monetary").cast("decimal(38,4)")
        loaders = {
            "clean_order_items": ("items", lines.line_net_revenue),
            "clean_customers": ("cleaned_customers", None),
            "category_month_revenue": ("cells", timeseries.from_wide),
            "rfm_segments": (
                "segments",
                lambda df: df.withColumn("monetary", monetary_decimal),
            ),
            "revenue_trend": ("trend", None),
            "revenue_forecast": ("forecast", None),
            "stockout_risk": ("risk", None),
            "top_stockout_risk": ("top_risk", None),
        }
        for table in tables:
            view_name, transform = loaders[table]
            setattr(
                self,
                view_name,
                transform(outputs.read(table)) if transform else outputs.read(table),
            )
        return self

    @cached_property
    def legacy(self) -> DataFrame:
        return legacy.normalize_headers(self.legacy_customers)

    @cached_property
    def cleaned_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.customers)

    @cached_property
    def merged_products(self) -> DataFrame:
        return cleaning.merge_product_catalog(
            cleaning.flag_price_outliers(self.products), self.catalog
        )

    @cached_property
    def items(self) -> DataFrame:
        return lines.clean_order_items(self.order_items)

    @cached_property
    def lines(self) -> DataFrame:
        """Completed order lines. Reuses ``items`` if set; otherwise deduplicates and joins in one shuffle by order."""
        if "items" in vars(self):
            return lines.completed_lines(self.items, self.orders)
        partitioned_items = HotKeys(self.order_items, "order_id").gathered(
            self.order_items, "order_id"
        )
        return lines.completed_lines(
            lines.clean_order_items(partitioned_items), self.orders
        )

    @cached_property
    def sales(self) -> DataFrame:
        return lines.completed_sales(self.items, self.orders)

    @cached_property
    def cells(self) -> DataFrame:
        return timeseries.revenue_by_category_month(self.lines, self.products)

    @cached_property
    def monthly(self) -> DataFrame:
        return timeseries.monthly_revenue(self.cells)

    @cached_property
    def trend(self) -> DataFrame:
        return forecasting.fit_trend(self.monthly)

    @cached_property
    def forecast(self) -> DataFrame:
        return forecasting.forecast(self.trend, self.parameters.horizon)

    @cached_property
    def segments(self) -> DataFrame:
        return segmentation.rfm_segments(self.sales)

    @cached_property
    def rated_buyers(self) -> DataFrame:
        return insights.buyer_ratings(
            segmentation.buyers(segmentation.customer_totals(self.sales)), self.reviews
        )

    @cached_property
    def matrix(self) -> DataFrame:
        return purchase_matrix(self.lines)

    @cached_property
    def demand(self) -> DataFrame:
        return inventory.monthly_demand(self.lines)

    @cached_property
    def demand_stats(self) -> DataFrame:
        return inventory.demand_stats(self.demand)

    @cached_property
    def risk(self) -> DataFrame:
        return inventory.stockout_risk(self.demand_stats, self.catalog)

    @cached_property
    def top_risk(self) -> DataFrame:
        return inventory.top_stockout_risk(
            self.risk, self.products, self.parameters.top_n
        )
