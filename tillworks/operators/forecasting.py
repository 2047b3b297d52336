"""Linear trends of monthly series, and forecasts with 95% prediction intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillworks.functions import trend
from tillworks.functions.dates import month_index_to_label, month_index
from tillworks.functions.numeric import safe_divide, zero_if_tiny

FORECAST_COLUMNS = ("point_forecast", "lower_95", "upper_95")
_FIT_COLUMNS = ("n_months", "intercept", "slope", "r_squared", "squared_error")
MODEL_COLUMNS = (*_FIT_COLUMNS, "last_month")


def _fit(series: DataFrame) -> DataFrame:
    """Add the model columns to rows that hold a series in ``points`` and its length in ``n_months``."""
    points = col("points")
    n = col("n_months")
    slope = col("slope")
    rss = col("squared_error")
    explained_ss = slope * slope * trend.index_sum_of_squares(n)
    return (
        series.withColumn("slope", trend.fit_slope(points, n))
        .withColumn("intercept", trend.fit_intercept(points, n, slope))
        .withColumn(
            "squared_error",
            trend.residual_sum_of_squares(points, n, col("intercept"), slope),
        )
        .withColumn(
            "r_squared",
            when(
                ~trend.is_constant(points, n),
                safe_divide(explained_ss, explained_ss + rss),
            ),
        )
    )


def _prediction_columns(x: Column) -> dict[str, Column]:
    prediction = col("intercept") + col("slope") * x
    margin = trend.prediction_margin(x, col("n_months"), col("squared_error"))
    return dict(
        zip(FORECAST_COLUMNS, (prediction, prediction - margin, prediction + margin))
    )


def _with_month_index(
    monthly: DataFrame, value_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based month index to each series. The index is positional, so missing months leave no gap."""
    index = row_number().over(Window.partitionBy(*by).orderBy("order_month")) - 1
    indexed = monthly.withColumn("month_index", index)
    return indexed.withColumn(
        "point", trend.point(col("month_index"), col(value_column))
    )


def fit_trend(
    monthly: DataFrame, value_column: str = "revenue", by: Sequence[str] = ()
) -> DataFrame:
    """Fit a linear trend and return one row of model parameters per series. Undefined statistics are null."""
    series = (
        _with_month_index(monthly, value_column, by)
        .groupBy(*by)
        .agg(
            sort_array(collect_list("point")).alias("points"),
            F.max("order_month").alias("last_month"),
        )
        .withColumn("n_months", size("points"))
    )
    return _fit(series).select(*by, *MODEL_COLUMNS)


def forecast(models: DataFrame, horizon: int = 2) -> DataFrame:
    """Forecast the next ``horizon`` months for each model row, preserving non-model columns."""
    keys = [name for name in models.columns if name not in MODEL_COLUMNS]
    future = models.withColumn(
        "month_index", explode(sequence("n_months", col("n_months") + horizon - 1))
    )
    return future.withColumns(_prediction_columns(col("month_index"))).select(
        *keys, "month_index", *FORECAST_COLUMNS
    )


def _is_within_interval(actual: Column, tolerance: float = 1e-6) -> Column:
    return actual.between(
        col("lower_95") - tolerance, col("upper_95") + tolerance
    ).alias("covered")


def forecast_against_actuals(
    model: DataFrame, monthly: DataFrame, horizon: int = 2
) -> DataFrame:
    """Compare a saved model's forecasts with actual revenue, up to ``horizon`` months past the end of ``monthly``.

    Forecasts start after the last training month. The result is empty if the model was fitted on fewer than three
    months. ``monthly`` is read twice.
    """
    train_end = month_index("last_month")
    actuals_end = monthly.select(F.max(month_index("order_month"))).scalar()
    forecasts = (
        model.filter("n_months >= 3")
        .withColumn("steps", greatest(actuals_end, train_end) - train_end + horizon)
        .withColumn("step", explode(sequence(lit(1), "steps")))
        .withColumn("order_month", month_index_to_label(train_end + col("step")))
        .withColumn("month_index", col("n_months") + col("step") - 1)
        .withColumns(_prediction_columns(col("month_index")))
    )
    month = col("order_month").alias("forecast_month")
    actual = col("revenue").cast("double")
    joined = forecasts.join(monthly, "order_month", "left")
    return joined.select(
        month,
        "month_index",
        *FORECAST_COLUMNS,
        actual.alias("actual"),
        _is_within_interval(actual),
    )


def fitted_values(monthly: DataFrame) -> DataFrame:
    """Return each month's actual revenue, fitted value and residual."""
    full_window = Window.orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    series = _with_month_index(monthly, "revenue").withColumn(
        "points", collect_list("point").over(full_window)
    )
    revenue = col("revenue").cast("double")
    fitted = col("intercept") + col("slope") * col("month_index")
    return _fit(series.withColumn("n_months", size("points"))).select(
        "order_month",
        "month_index",
        revenue.alias("revenue"),
        fitted.alias("fitted"),
        zero_if_tiny(revenue - fitted).alias("residual"),
    )


def backtest(
    revenue_grid: DataFrame, min_history: int = 12, tolerance: float = 1e-6
) -> DataFrame:
    """Run a one-step-ahead, expanding-window backtest per category and flag whether each interval covers the actual."""
    prior_months = (
        Window.partitionBy("category")
        .orderBy("order_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    series = (
        _with_month_index(revenue_grid, "net_revenue", ["category"])
        .withColumns(
            {
                "points": collect_list("point").over(prior_months),
                "n_months": col("month_index"),
            }
        )
        .filter(col("month_index") >= min_history)
    )
    actual = col("net_revenue").cast("double")
    predicted = _fit(series).withColumns(_prediction_columns(col("month_index")))
    return predicted.select(
        "category",
        "order_month",
        actual.alias("actual"),
        *FORECAST_COLUMNS,
        _is_within_interval(actual, tolerance),
    )


def product_demand_forecast(
    demand: DataFrame, horizon: int = 2, min_months: int = 3
) -> DataFrame:
    """Forecast each product's monthly units with a trend fitted from its first sale to the last month in ``demand``.

    Months without demand count as 0. ``demand`` is read twice.
    """
    monthly = demand.select(
        "product_id", month_index("order_month").alias("month"), "units"
    )
    last_month = monthly.select(F.max("month")).scalar()
    first_month = col("first_month")
    sales_history = sort_array(collect_list(struct("month", "units")))
    series = (
        monthly.groupBy("product_id")
        .agg(F.min("month").alias("first_month"), sales_history.alias("sold"))
        .withColumn(
            "points",
            transform(
                "sold", lambda sale: trend.point(sale.month - first_month, sale.units)
            ),
        )
        .withColumn("n_months", last_month - first_month + 1)
        .filter(col("n_months") >= min_months)
    )
    return forecast(
        _fit(series).select("product_id", "first_month", *_FIT_COLUMNS), horizon
    ).select(
        "product_id",
        month_index_to_label(first_month + col("month_index")).alias("forecast_month"),
        *(zero_if_tiny(col(name)).alias(name) for name in FORECAST_COLUMNS),
    )
