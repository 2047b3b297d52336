"""DuckDB SQL for the headline metrics of the JSON summary."""

from tillworks.plans import customers_sql, inventory_sql, revenue_sql

RISK_CANDIDATES = f"SELECT * FROM ({inventory_sql.REORDER_POINTS}) SEMI JOIN products USING (product_id) LIMIT 5"

_HEADLINE_METRICS = (
    ("q1", customers_sql.SEGMENT_REVENUE, "segment", "revenue"),
    ("q1", customers_sql.SEGMENT_DEMOGRAPHICS, "segment", "avg_age pct_female"),
    ("q2", revenue_sql.SEASONAL_PROFILE, "calendar_month", "avg_revenue"),
    ("q3", revenue_sql.CATEGORY_EFFECTIVE_MARGIN, "category", "effective_margin_pct"),
    (
        "q4",
        customers_sql.RATING_VS_REPEAT_PURCHASE,
        "'all'",
        "correlation one_time_avg_rating repeat_avg_rating",
    ),
    ("q5", customers_sql.DEVICE_COUNTRY_CONVERSION, "label", "conversion_rate"),
    ("q6", revenue_sql.REVENUE_TREND, "'all'", "r_squared"),
    (
        "q6",
        revenue_sql.REVENUE_FORECAST,
        "month_index",
        "point_forecast lower_95 upper_95",
    ),
    (
        "q7",
        f"SELECT count(*) AS row_count FROM ({RISK_CANDIDATES})",
        "'all'",
        "row_count",
    ),
    (
        "q8",
        revenue_sql.REVENUE_OVERSTATEMENT,
        "'all'",
        "naive_total cleaned_total pct_overstatement",
    ),
)

INSIGHT_SUMMARY_JSON = "\nUNION ALL\n".join(
    f"SELECT '{question}' AS question, '{metric}' AS metric, CAST({item_expr} AS VARCHAR) AS item, "
    f"CAST({metric} AS DOUBLE) AS value FROM ({query})"
    for question, query, item_expr, metrics in _HEADLINE_METRICS
    for metric in metrics.split()
)
