"""DuckDB SQL for the row counts and control totals of the batch phases."""

from tillworks.plans import (
    cleaning_sql,
    customers_sql,
    inventory_sql,
    legacy_sql,
    products_sql,
    revenue_sql,
)
from tillworks.plans.reports_sql import SQL_REPORT_EXPORT
from tillworks.plans.summary_sql import RISK_CANDIDATES


def _control_totals_sql(
    output: str, query: str, sum_expr: str | None, count_expr: str = "*"
) -> str:
    total_expr = f"coalesce(sum({sum_expr}), 0)" if sum_expr else "NULL"
    aggregates = f"count({count_expr}) AS row_count, CAST({total_expr} AS DOUBLE) AS control_total"
    return f"SELECT '{output}' AS output, {aggregates} FROM ({query})"


CLEANING_PHASE = "\nUNION ALL\n".join(
    [
        _control_totals_sql("clean_customers", cleaning_sql.CLEAN_CUSTOMERS, "age"),
        _control_totals_sql(
            "clean_legacy_customers",
            legacy_sql.CLEAN_LEGACY_CUSTOMERS,
            "IF(signup_date IS NULL, 0, 1)",
        ),
        _control_totals_sql(
            "clean_products", cleaning_sql.MERGE_PRODUCT_CATALOG, "stock_units"
        ),
        _control_totals_sql(
            "clean_order_items",
            cleaning_sql.CLEAN_ORDER_ITEMS,
            "CAST(net_revenue AS DECIMAL(38,4))",
        ),
        _control_totals_sql("clean_reviews_full", "FROM reviews", "rating"),
        _control_totals_sql(
            "clean_reviews_with_text", cleaning_sql.REVIEWS_WITH_TEXT, "rating"
        ),
        _control_totals_sql(
            "category_month_revenue",
            revenue_sql.CATEGORY_MONTH_REVENUE,
            "net_revenue",
            "DISTINCT category",
        ),
        _control_totals_sql(
            "weekly_active_customers",
            customers_sql.WEEKLY_ACTIVE_CUSTOMERS,
            "active_customers",
        ),
    ]
)

ANALYSIS_PHASE = "\nUNION ALL\n".join(
    [
        _control_totals_sql("rfm_segments", customers_sql.RFM_SEGMENTS, "rfm_score"),
        _control_totals_sql(
            "product_similarity", products_sql.PRODUCT_SIMILARITY, "similarity"
        ),
        _control_totals_sql("revenue_trend", revenue_sql.REVENUE_TREND, "slope"),
        _control_totals_sql(
            "revenue_forecast", revenue_sql.REVENUE_FORECAST, "point_forecast"
        ),
        _control_totals_sql("stockout_risk", inventory_sql.REORDER_POINTS, "stock"),
        _control_totals_sql("top_stockout_risk", RISK_CANDIDATES, None),
    ]
)

FULL_ANALYTICS_RUN = f"""
SELECT 'extract' AS phase, report AS output, row_count FROM ({SQL_REPORT_EXPORT})
UNION ALL SELECT 'clean', output, row_count FROM ({CLEANING_PHASE})
UNION ALL SELECT 'analyze', output, row_count FROM ({ANALYSIS_PHASE})
UNION ALL SELECT 'insights', 'phase4_summary', 1"""
