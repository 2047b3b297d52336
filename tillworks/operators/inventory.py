"""Monthly demand, reorder points and stockout risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, sqrt, when

from tillworks.functions.numeric import (
    Z_95,
    normal_tail,
    safe_divide,
    round_stably,
    rounded_ratio,
)
from tillworks.operators.lines import purchases

# Standard deviations of safety stock, for a service level of about 95%.
SAFETY_FACTOR = 1.65

# Sample size, in months of demand, assumed for the binomial confidence interval of a stockout probability.
NUM_TRIALS = 5000

RISK_COLUMNS = ("stockout_probability", "ci_95_lower", "ci_95_upper")


def monthly_demand(lines: DataFrame) -> DataFrame:
    """Sum units sold per product and month. Returns are not subtracted, and months without sales have no row."""
    dated_purchases = purchases(lines).filter("order_date IS NOT NULL")
    return dated_purchases.groupBy("product_id", "order_month").agg(
        F.sum("quantity").alias("units")
    )


def _demand_aggregates() -> dict[str, Column]:
    units_squared = col("units").cast("decimal(19,0)") * col("units")
    return {
        "selling_months": count("*"),
        "total_units": F.sum("units"),
        "squares": F.sum(units_squared),
    }


def _with_moments(sums: DataFrame) -> DataFrame:
    n = col("selling_months")
    units = col("total_units").cast("decimal(19,0)")
    variance = safe_divide(n * col("squares") - units * units, n * (n - 1))
    moments = {
        "selling_months": n.cast("int"),
        "mean_demand": safe_divide(units, n),
        "std_demand": sqrt(variance),
    }
    return sums.filter(n >= 2).withColumns(moments).drop("squares")


def _reorder_point(safety_factor: float) -> Column:
    return round_stably(col("mean_demand") + safety_factor * col("std_demand"), 1)


def demand_stats(demand: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of each product's demand over its months with sales.

    Products with fewer than two such months are excluded. Both statistics use exact integer sums, so they do not
    depend on row order.
    """
    return _with_moments(
        demand.groupBy("product_id").agg(
            *(expr.alias(name) for name, expr in _demand_aggregates().items())
        )
    )


def stock_levels(catalog: DataFrame) -> DataFrame:
    """Return the stock level per SKU, taking the minimum across duplicate catalog rows."""
    valid_rows = catalog.filter("sku IS NOT NULL")
    return valid_rows.groupBy(col("sku").alias("product_id")).agg(
        F.min("in_stock_units").alias("stock")
    )


def reorder_points(
    stats: DataFrame, catalog: DataFrame, safety_factor: float = SAFETY_FACTOR
) -> DataFrame:
    """Join demand statistics to catalog stock levels and add the recommended reorder point."""
    reorder_point = _reorder_point(safety_factor)
    return (
        stock_levels(catalog)
        .join(stats, "product_id")
        .withColumn("recommended_reorder_point", reorder_point)
    )


def reorder_point_backtest(
    demand: DataFrame, catalog: DataFrame, safety_factor: float = SAFETY_FACTOR
) -> DataFrame:
    """Backtest each month with sales against the reorder point from the product's prior ones (at least two)."""
    prior_months = (
        Window.partitionBy("product_id")
        .orderBy("order_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stocked = demand.join(stock_levels(catalog), "product_id", "left_semi")
    backtest = _with_moments(
        stocked.withColumns(
            {
                name: expr.over(prior_months)
                for name, expr in _demand_aggregates().items()
            }
        )
    )
    shortfall = greatest(
        col("units") - _reorder_point(safety_factor).cast("decimal(24,1)"), lit(0)
    )
    return backtest.groupBy("product_id").agg(
        count("*").cast("int").alias("months_judged"),
        count_if(shortfall == 0).cast("int").alias("months_covered"),
        safe_divide(count_if(shortfall == 0), count("*")).alias("coverage"),
        F.sum(shortfall).cast("double").alias("units_short"),
    )


def with_stockout_probability(
    inventory: DataFrame, trials: int = NUM_TRIALS
) -> DataFrame:
    """Add the probability that monthly demand exceeds ``stock``, with its 95% confidence interval.

    Demand is assumed to be normally distributed and clipped at 0. Evaluating the normal tail directly gives the value
    a Monte Carlo simulation converges to, without the per-trial cost.
    """
    stock = col("stock")
    mean = col("mean_demand")
    stddev = col("std_demand")
    tail_probability = (
        when(stock < 0, 1.0)
        .when(stddev == 0, (mean > stock).cast("double"))
        .otherwise(normal_tail(col("_cover")))
    )
    p = col("stockout_probability")
    margin = Z_95 * sqrt(p * (1 - p) / trials)
    lower = when(p < margin, 0.0).otherwise(p - margin)
    upper = when(p + margin > 1, 1.0).otherwise(p + margin)
    return (
        inventory.withColumn("_cover", safe_divide(stock - mean, stddev))
        .withColumn("stockout_probability", F.round(tail_probability, 4))
        .withColumns(
            {"ci_95_lower": F.round(lower, 4), "ci_95_upper": F.round(upper, 4)}
        )
        .drop("_cover")
    )


def stockout_risk(
    stats: DataFrame, catalog: DataFrame, trials: int = NUM_TRIALS
) -> DataFrame:
    mean = rounded_ratio("total_units", "selling_months", 1).alias(
        "mean_monthly_demand"
    )
    scored = with_stockout_probability(reorder_points(stats, catalog), trials)
    return scored.select(
        "product_id", "stock", mean, *RISK_COLUMNS, "recommended_reorder_point"
    )


def top_stockout_risk(
    risk: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the shop's own products with the highest stockout probability, with name and category."""
    enriched = risk.join(
        products.select("product_id", "name", "category"), "product_id"
    )
    return enriched.orderBy(desc("stockout_probability"), "product_id").limit(limit)


def top_demand_stockout(
    stats: DataFrame, catalog: DataFrame, limit: int = 3, trials: int = NUM_TRIALS
) -> DataFrame:
    """Return the stockout risk of the products with the highest mean demand.

    ``limit`` is applied before the join to stock levels, so the result may have fewer rows.
    """
    top_products = stats.orderBy(desc("mean_demand"), "product_id").limit(limit)
    scored = with_stockout_probability(
        stock_levels(catalog).join(top_products, "product_id"), trials
    )
    return scored.select(
        "product_id",
        "stock",
        col("mean_demand").alias("mean_monthly_demand"),
        *RISK_COLUMNS
    )
