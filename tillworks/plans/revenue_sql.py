"""DuckDB SQL equivalents of the revenue jobs."""

from tillworks.plans.views_sql import (
    AMOUNT,
    CATEGORY_MONTH_TOTALS,
    ITEMS,
    LINES,
    MONTHLY,
    fit_linear_trends,
    forecast_columns,
)

_TREND = f"""
SELECT coalesce(max(n), 0) AS n, max(intercept) AS intercept, max(slope) AS slope, max(sse) AS sse
FROM ({fit_linear_trends(f"SELECT 0 AS series, month_index AS x, CAST(revenue AS DOUBLE) AS y FROM ({MONTHLY})")})"""

CATEGORY_MONTH_REVENUE = f"""
WITH cells AS ({CATEGORY_MONTH_TOTALS})
SELECT category, order_month, CAST(coalesce(net_revenue, 0) AS DOUBLE) AS net_revenue
FROM (SELECT DISTINCT category FROM cells) CROSS JOIN (SELECT DISTINCT order_month FROM cells)
LEFT JOIN cells USING (category, order_month)"""

MONTHLY_REVENUE_SERIES = f"""
SELECT order_month, CAST(m.revenue AS DOUBLE) AS revenue,
       (m.revenue + lag(m.revenue) OVER months + lag(m.revenue, 2) OVER months) / 3 AS rolling_avg,
       order_month = first(order_month) OVER (ORDER BY m.revenue DESC, order_month) AS is_peak,
       order_month = first(order_month) OVER (ORDER BY m.revenue, order_month) AS is_trough
FROM ({MONTHLY}) m WINDOW months AS (ORDER BY order_month)"""

MONTHLY_REVENUE = f"SELECT order_month, revenue FROM ({MONTHLY_REVENUE_SERIES})"

ROLLING_REVENUE = (
    f"SELECT order_month, revenue, rolling_avg FROM ({MONTHLY_REVENUE_SERIES})"
)

REVENUE_PEAK_TROUGH = f"""
SELECT max(order_month) FILTER (is_peak) AS peak_month, max(revenue) AS peak_revenue,
       max(order_month) FILTER (is_trough) AS trough_month, min(revenue) AS trough_revenue
FROM ({MONTHLY_REVENUE_SERIES})"""

SEASONAL_PROFILE = f"""
SELECT monthname(CAST(order_month || '-01' AS DATE)) AS calendar_month, CAST(count(*) AS INT) AS years,
       CAST(avg(revenue) AS DOUBLE) AS avg_revenue
FROM ({MONTHLY}) GROUP BY ALL"""

REVENUE_TREND = f"""
SELECT CAST(n AS INT) AS n_months, intercept, slope,
       1 - sse / (SELECT CASE WHEN min(revenue) < max(revenue) THEN var_pop(revenue) * count(*) END FROM ({MONTHLY}))
           AS r_squared
FROM ({_TREND})"""

TREND_FITTED_VALUES = f"""
SELECT order_month, month_index, CAST(revenue AS DOUBLE) AS revenue, intercept + slope * month_index AS fitted,
       CASE WHEN abs(revenue - fitted) < 1e-6 THEN 0 ELSE revenue - fitted END AS residual
FROM ({MONTHLY}), ({_TREND})"""

REVENUE_FORECAST = f"""
SELECT CAST(n + range AS INT) AS month_index, {forecast_columns("(n + range)")} FROM ({_TREND}), range(2)"""

FORECAST_FROM_EARLIER_RUN = f"""
WITH monthly AS (SELECT *, CAST(order_month || '-01' AS DATE) AS month FROM ({MONTHLY})),
earlier AS (SELECT 0 AS series, month_index AS x, revenue AS y, month FROM monthly WHERE month < '2024-07-01'),
ahead AS (
    SELECT fitted, unnest(range(date_diff('month', fitted, (SELECT max(month) FROM monthly)) + 2)) AS step
    FROM (SELECT max(month) AS fitted FROM earlier)),
forecasts AS (
    SELECT strftime(fitted + to_months(step::INT + 1), '%Y-%m') AS forecast_month, (n + step)::INT AS month_index,
           {forecast_columns("(n + step)")}
    FROM ({fit_linear_trends("FROM earlier")}), ahead WHERE n >= 3)
SELECT forecasts.*, revenue::DOUBLE AS actual, actual BETWEEN lower_95 - 1e-6 AND upper_95 + 1e-6 AS covered
FROM forecasts LEFT JOIN monthly ON order_month = forecast_month"""

_HISTORIES = """
SELECT (later.category, later.x) AS series, earlier.x, earlier.net_revenue AS y
FROM grid later JOIN grid earlier ON earlier.category = later.category AND earlier.x < later.x"""

CATEGORY_FORECAST_BACKTEST = f"""
WITH grid AS (SELECT *, dense_rank() OVER (ORDER BY order_month) - 1 AS x FROM ({CATEGORY_MONTH_REVENUE}))
SELECT category, order_month, net_revenue AS actual, {forecast_columns("x")},
       actual BETWEEN lower_95 - 1e-6 AND upper_95 + 1e-6 AS covered
FROM grid JOIN ({fit_linear_trends(_HISTORIES)}) ON series = (category, x) WHERE x >= 12"""

CATEGORY_EFFECTIVE_MARGIN = f"""
SELECT category, CAST(revenue AS DOUBLE) AS net_revenue, CAST(spent AS DOUBLE) AS net_cost,
       100 * (revenue - spent) / nullif(revenue, 0) AS effective_margin_pct
FROM (SELECT category, coalesce(sum(amount), 0) AS revenue,
             coalesce(sum(CAST(quantity AS DECIMAL(20,0)) * cost), 0) AS spent
      FROM ({ITEMS}) JOIN products USING (product_id) WHERE category IS NOT NULL GROUP BY ALL)"""

REVENUE_OVERSTATEMENT = f"""
SELECT CAST(naive AS DOUBLE) AS naive_total, CAST(cleaned AS DOUBLE) AS cleaned_total,
       100 * (naive - cleaned) / nullif(cleaned, 0) AS pct_overstatement
FROM (SELECT coalesce(sum(amount), 0) AS naive FROM ({ITEMS}) JOIN shop_orders USING (order_id)),
     (SELECT coalesce(sum(amount), 0) AS cleaned FROM ({LINES}))"""

ORDER_STATUS_MIX = """
SELECT status, count(*) AS num_orders, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM shop_orders WHERE status IS NOT NULL GROUP BY status"""

MONTHLY_REVENUE_BRIDGE = f"""
SELECT strftime(order_date, '%Y-%m') AS order_month,
       CAST(sum(IF(quantity > 0, amount, 0)) AS DOUBLE) AS gross_sales,
       CAST(sum(IF(quantity > 0 AND again, amount, 0)) AS DOUBLE) AS duplicate_sales,
       CAST(sum(IF(quantity < 0 AND NOT again, -amount, 0)) AS DOUBLE) AS returned,
       CAST(sum(IF(status IS DISTINCT FROM 'completed' AND NOT again, amount, 0)) AS DOUBLE) AS not_completed,
       CAST(sum(IF(status = 'completed' AND NOT again, amount, 0)) AS DOUBLE) AS net_revenue
FROM (SELECT *, coalesce({AMOUNT}, 0) AS amount, order_item_id NOT IN (SELECT order_item_id FROM ({ITEMS})) AS again
      FROM order_items)
JOIN shop_orders USING (order_id) GROUP BY ALL"""

REVENUE_MARGIN_CUBE = f"""
SELECT CAST(grouping(country, category, order_month) AS INT) AS rolled_up, country, category, order_month,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS net_revenue,
       CAST(coalesce(sum(amount), 0) - coalesce(sum(CAST(quantity AS DECIMAL(20,0)) * cost), 0) AS DOUBLE) AS margin,
       count(DISTINCT order_id) AS num_orders, count(DISTINCT customer_id) AS buyers
FROM ({LINES}) LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
GROUP BY CUBE (country, category, order_month) HAVING count(*) > 0"""
