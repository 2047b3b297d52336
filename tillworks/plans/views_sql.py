"""DuckDB SQL for the shared intermediate views. Each query is self-contained and reads only the input tables."""

AMOUNT = "CAST(quantity AS DECIMAL(20,0)) * unit_price * (1 - discount)"

ITEMS = f"""
SELECT min(order_item_id) AS order_item_id, order_id, product_id, quantity, unit_price, discount, {AMOUNT} AS amount
FROM order_items GROUP BY order_id, product_id, quantity, unit_price, discount"""

LINES = f"""
SELECT i.*, customer_id, order_date, strftime(order_date, '%Y-%m') AS order_month
FROM ({ITEMS}) i JOIN shop_orders USING (order_id) WHERE status = 'completed'"""

CATEGORY_MONTH_TOTALS = f"""
SELECT category, order_month, count(*) AS num_lines, coalesce(sum(amount), 0) AS net_revenue
FROM ({LINES}) JOIN products USING (product_id)
WHERE category IS NOT NULL AND order_month IS NOT NULL GROUP BY ALL"""

MONTHLY = f"""
SELECT order_month, sum(net_revenue) AS revenue,
       CAST(row_number() OVER (ORDER BY order_month) - 1 AS INT) AS month_index
FROM ({CATEGORY_MONTH_TOTALS}) GROUP BY order_month"""


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace and converts an empty result to null."""
    return rf"nullif(regexp_replace({expr}, '^[\p{{Z}}\t-\r\x85]+|[\p{{Z}}\t-\r\x85]+$', '', 'g'), '')"


def rounded_quotient(numerator: str, count: str, scale: int) -> str:
    """Return SQL that divides an exact numeric by a count, rounding half away from zero in integer arithmetic."""
    dividend = f"CAST(({numerator}) * 10000 AS HUGEINT)"
    divisor = f"(nullif({count}, 0) * 10000)"
    return f"sign({dividend}) * ((abs({dividend}) * {2 * 10**scale} + {divisor}) // (2 * {divisor})) / {10**scale}"


def exact_percentiles(relation: str, column: str, percentiles: str) -> str:
    """Return SQL for a list of the column's interpolated percentiles, each scaled by 100 to stay exact."""
    return f"""(
    SELECT list_transform({percentiles}, lambda p:
        sorted[p * (n - 1) // 100 + 1] * (100 - p * (n - 1) % 100)
        + sorted[least(p * (n - 1) // 100 + 2, n)] * (p * (n - 1) % 100))
    FROM (SELECT list(CAST(c.{column} AS DECIMAL(34,4)) ORDER BY c.{column}) AS sorted, count(*) AS n
          FROM {relation} c WHERE c.{column} IS NOT NULL))"""


def forecast_columns(x: str) -> str:
    """Return SQL for the forecast and 95% prediction interval at index ``x``, from n, intercept, slope and sse."""
    leverage = f"1 / n + ({x} - (n - 1) / 2) ** 2 * 12 / (n ** 3 - n)"
    margin = f"CASE WHEN n > 2 THEN 1.96 * sqrt(sse / (n - 2) * (1 + {leverage})) END"
    forecast = f"intercept + slope * {x}"
    return f"{forecast} AS point_forecast, {forecast} - {margin} AS lower_95, {forecast} + {margin} AS upper_95"


def fit_linear_trends(points_query: str) -> str:
    """Return SQL that fits a linear regression (n, intercept, slope, sse) per series to (series, x, y) rows."""
    return f"""
    SELECT series, count(*) AS n, any_value(a) AS intercept, any_value(b) AS slope, sum((y - a - b * x) ** 2) AS sse
    FROM (SELECT *, CASE WHEN count(*) OVER s > 1 THEN regr_intercept(y, x) OVER s END AS a,
                 CASE WHEN count(*) OVER s > 1 THEN regr_slope(y, x) OVER s END AS b
          FROM ({points_query}) WINDOW s AS (PARTITION BY series))
    GROUP BY series"""
