"""Revenue and activity time series. Revenue is net: deduplicated lines of completed orders, minus returns.

The unpartitioned revenue windows in this module process only one row per calendar month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_format,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sort_array,
    when,
)

from tillworks.functions.dates import month_start, week_end
from tillworks.functions.money import total
from tillworks.functions.numeric import safe_divide
from tillworks.operators.lines import with_category
from tillworks.sources.scratch import materialize


def revenue_by_category_month(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate ``num_lines`` and exact ``net_revenue`` for each category and month with order lines."""
    per_product = (
        lines.filter("order_date IS NOT NULL")
        .groupBy("product_id", "order_month")
        .agg(count("*").alias("num_lines"), F.sum("net_revenue").alias("net_revenue"))
    )
    return add_up_cells(with_category(per_product, products))


def add_up_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy("category", "order_month").agg(
        F.sum("num_lines").alias("num_lines"), total("net_revenue").alias("net_revenue")
    )


def category_month_revenue(cells: DataFrame) -> DataFrame:
    """Densify ``cells`` to every combination of its categories and months, filling missing revenue with 0."""
    cells = materialize(cells.select("category", "order_month", "net_revenue"))
    months = cells.select(collect_set("order_month")).scalar()
    zero_grid = (
        cells.select("category")
        .distinct()
        .withColumn("months", months)
        .select(
            "category",
            explode("months").alias("order_month"),
            lit(0).alias("net_revenue"),
        )
    )
    return (
        cells.unionByName(zero_grid)
        .groupBy("category", "order_month")
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )


def to_wide(cells: DataFrame) -> DataFrame:
    """Pivot to one row per category with ascending month columns. Scans ``cells`` twice, first to list the months."""
    months = cells.select(sort_array(collect_set("order_month"))).first()[0]
    wide = (
        cells.groupBy("category").pivot("order_month", months).sum("net_revenue")
        if months
        else cells
    )
    return wide.selectExpr(
        "category", *(f"coalesce(`{month}`, 0) AS `{month}`" for month in months)
    )


def from_wide(wide: DataFrame) -> DataFrame:
    if wide.columns == ["category"]:
        return wide.selectExpr(
            "category",
            "string(NULL) AS order_month",
            "CAST(0 AS DECIMAL(38,4)) AS net_revenue",
        )
    return wide.unpivot("category", None, "order_month", "net_revenue")


def monthly_revenue(cells: DataFrame) -> DataFrame:
    """Sum all categories into ``(order_month, revenue)``. Months without order lines are omitted."""
    return cells.groupBy("order_month").agg(F.sum("net_revenue").alias("revenue"))


def rolling_revenue(monthly: DataFrame, months: int = 3) -> DataFrame:
    """Add ``rolling_avg``, the trailing mean over ``months`` rows; null until the window is full."""
    trailing_window = Window.orderBy("order_month").rowsBetween(1 - months, 0)
    mean = F.sum("revenue").over(trailing_window).cast("double") / months
    return monthly.withColumn(
        "rolling_avg", when(count("*").over(trailing_window) == months, mean)
    )


def mark_peak_and_trough(monthly: DataFrame) -> DataFrame:
    """Flag the highest and lowest revenue months as ``is_peak`` and ``is_trough``, breaking ties by earliest month."""
    orderings = {"is_peak": desc("revenue"), "is_trough": asc("revenue")}
    return monthly.withColumns(
        {
            flag: row_number().over(Window.orderBy(sort_key, "order_month")) == 1
            for flag, sort_key in orderings.items()
        }
    )


def revenue_peak_trough(monthly: DataFrame) -> DataFrame:
    """Return one row with the peak and trough months and their revenue."""
    return mark_peak_and_trough(monthly).agg(
        *(
            F.max(when(col(f"is_{extreme}"), col(column))).alias(f"{extreme}_{suffix}")
            for extreme in ("peak", "trough")
            for suffix, column in (("month", "order_month"), ("revenue", "revenue"))
        )
    )


def seasonal_profile(monthly: DataFrame) -> DataFrame:
    """Average each calendar month's revenue across the years in which it had order lines."""
    month_name = date_format(month_start("order_month"), "MMMM").alias("calendar_month")
    return monthly.groupBy(month_name).agg(
        count("*").cast("int").alias("years"),
        safe_divide(F.sum("revenue"), count("*")).alias("avg_revenue"),
    )


def weekly_active_customers(sessions: DataFrame) -> DataFrame:
    """Count distinct customers per week ending Sunday, filling gaps between the first and last week with 0."""
    visits = sessions.filter("session_date IS NOT NULL").select(
        week_end("session_date").alias("week"), "customer_id"
    )
    weekly_counts = visits.groupBy("week").agg(
        count_distinct("customer_id").alias("visitors")
    )
    # Explode each week to fill the gap before the next active one. The unpartitioned window has one row per week.
    gap_end = coalesce(
        date_sub(lead("week").over(Window.orderBy("week")), 7), col("week")
    )
    return (
        weekly_counts.withColumn("last_silent", gap_end)
        .selectExpr(
            "week",
            "visitors",
            "explode(sequence(0, datediff(last_silent, week), 7)) AS days",
        )
        .selectExpr(
            "date_add(week, days) AS session_date",
            "IF(days = 0, visitors, 0) AS active_customers",
        )
    )
