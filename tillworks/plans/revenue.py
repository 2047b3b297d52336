"""Net revenue jobs: time series, forecasts, margins, and reconciliation with reported sales."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.functions.money import as_doubles
from tillworks.operators import finance, forecasting, insights, timeseries
from tillworks.plans.views import Parameters, Source, Views
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.tables import Outputs


@scratch_scope()
def category_month_revenue(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write zero-filled net revenue per category, pivoted by month, and return it in long format."""
    views = Views(spark, source).share("cells")
    wide_df = Outputs(spark, output_dir).publish(
        "category_month_revenue", timeseries.to_wide(views.cells), "csv"
    )
    return as_doubles(timeseries.from_wide(wide_df), "net_revenue")


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return net revenue per month."""
    return as_doubles(Views(spark, source).monthly, "revenue")


def rolling_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly net revenue with its trailing three-month average."""
    return as_doubles(
        timeseries.rolling_revenue(Views(spark, source).monthly), "revenue"
    )


def revenue_peak_trough(spark: SparkSession, source: Source) -> DataFrame:
    """Return the peak and trough months with their net revenue."""
    return as_doubles(
        timeseries.revenue_peak_trough(Views(spark, source).monthly),
        "peak_revenue",
        "trough_revenue",
    )


def monthly_revenue_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly net revenue with its trailing three-month average and flags for the peak and trough months."""
    series_df = timeseries.mark_peak_and_trough(
        timeseries.rolling_revenue(Views(spark, source).monthly)
    )
    return as_doubles(series_df, "revenue")


def seasonal_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute seasonality as the average net revenue of each calendar month across years."""
    return timeseries.seasonal_profile(Views(spark, source).monthly)


def revenue_trend(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: datetime.date | None = None,
) -> DataFrame:
    """Fit a linear trend to monthly net revenue (before ``cutoff``, if given), save it, and return the fit summary."""
    views = Views(spark, source)
    if cutoff:
        views.lines = views.lines.filter(col("order_date") < cutoff.isoformat())
    return (
        Outputs(spark, output_dir)
        .publish("revenue_trend", views.trend)
        .drop("squared_error", "last_month")
    )


def trend_fitted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each month's net revenue with its fitted trend value and residual."""
    return forecasting.fitted_values(Views(spark, source).monthly)


def revenue_forecast(
    spark: SparkSession, source: Source, output_dir: str | None = None, horizon: int = 2
) -> DataFrame:
    """Save the trend model, reload it, and write a monthly net revenue forecast with 95% prediction intervals."""
    views = Views(spark, source, Parameters(horizon))
    outputs = Outputs(spark, output_dir)
    outputs.table("revenue_trend").replace(views.trend)
    return outputs.publish(
        "revenue_forecast", views.use_saved(outputs, "revenue_trend").forecast, "csv"
    )


@scratch_scope()
def forecast_from_earlier_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    model_dir: str | None = None,
    horizon: int = 2,
    cutoff: datetime.date = datetime.date(2024, 7, 1),
) -> DataFrame:
    """Forecast with the trend model from a previous run and compare the result with subsequent monthly actuals.

    ``model_dir`` is the previous run's output directory. An existing model is never refitted; if none exists,
    ``revenue_trend`` is first run on the months before ``cutoff``.
    """
    views = Views(spark, source, Parameters(horizon))
    outputs = Outputs(spark, output_dir)
    model_outputs = Outputs(spark, model_dir or outputs.path)
    if not model_outputs.has("revenue_trend"):
        revenue_trend(spark, source, model_outputs.path, cutoff)
    model = model_outputs.read_model("revenue_trend", forecasting.MODEL_COLUMNS)
    comparison_df = forecasting.forecast_against_actuals(
        model, views.share("monthly").monthly, horizon
    )
    return outputs.publish("checked_forecast", comparison_df)


def category_forecast_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """Backtest the trend forecast per category, predicting each month from an expanding window of prior months."""
    return forecasting.backtest(
        timeseries.category_month_revenue(Views(spark, source).cells)
    )


def category_effective_margin(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each category's margin after discounts and returns, as a percentage of its net revenue."""
    views = Views(spark, source)
    return finance.category_effective_margin(views.items, views.products)


def revenue_overstatement(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much revenue is overstated when orders are not filtered by status."""
    views = Views(spark, source)
    return finance.revenue_overstatement(views.items, views.orders)


def order_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of orders in each status."""
    return insights.order_status_mix(Views(spark, source).orders)


def monthly_revenue_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly reported sales to net revenue by deducting duplicates, returns and non-completed orders."""
    views = Views(spark, source)
    return finance.monthly_revenue_bridge(views.order_items, views.orders)


def revenue_margin_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate net revenue, margin, orders and buyers by country, category and month, with all subtotals."""
    views = Views(spark, source)
    return finance.revenue_margin_cube(
        views.lines, views.customers, views.products, views.order_items.count()
    )


def approx_paid_price_fences(spark: SparkSession, source: Source) -> DataFrame:
    """Compute outlier fences for paid prices per category and month, using approximate quartiles."""
    views = Views(spark, source)
    return finance.paid_price_fences(views.lines, views.products)
