"""Demand and inventory analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import forecasting, inventory
from tillworks.plans.views import Parameters, Source, Views
from tillworks.sources.tables import Outputs


def monthly_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold per product and month."""
    return Views(spark, source).demand


def demand_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean and standard deviation of monthly demand for each product with sales in at least two months."""
    return Views(spark, source).demand_stats.drop("total_units")


def reorder_points(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each stocked product's demand mean, standard deviation and reorder point."""
    shop = Views(spark, source)
    return inventory.reorder_points(shop.demand_stats, shop.catalog).drop("total_units")


def reorder_point_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest how often each stocked product's reorder point, computed from prior months, covered monthly demand."""
    shop = Views(spark, source)
    return inventory.reorder_point_backtest(shop.demand, shop.catalog)


def stockout_risk(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write the probability that monthly demand exceeds stock for each stocked product, with a 95% interval."""
    return Outputs(spark, output_dir).publish(
        "stockout_risk", Views(spark, source).risk
    )


def top_stockout_risk(
    spark: SparkSession, source: Source, output_dir: str | None = None, top_n: int = 5
) -> DataFrame:
    """Write the ``top_n`` shop products by stockout risk, with their reorder points."""
    top_risk = Views(spark, source, Parameters(top_n=top_n)).top_risk
    return Outputs(spark, output_dir).publish("top_stockout_risk", top_risk, "csv")


def top_demand_stockout(spark: SparkSession, source: Source) -> DataFrame:
    """Compute stockout risk for the three products with the highest mean monthly demand."""
    shop = Views(spark, source)
    return inventory.top_demand_stockout(shop.demand_stats, shop.catalog)


def product_demand_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a linear trend per product and forecast the next two months of demand with 95% prediction intervals."""
    return forecasting.product_demand_forecast(
        Views(spark, source).share("demand").demand
    )
