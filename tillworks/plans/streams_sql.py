"""DuckDB SQL for the results of the streaming jobs after all input has been processed."""

from tillworks.plans.customers_sql import RFM_METRICS
from tillworks.plans.incremental_sql import UPSERT_ORDERS
from tillworks.plans.inventory_sql import MONTHLY_DEMAND, STOCK_LEVELS
from tillworks.plans.views_sql import CATEGORY_MONTH_TOTALS

STREAM_CATEGORY_MONTH_REVENUE = f"SELECT * REPLACE (CAST(net_revenue AS DOUBLE) AS net_revenue) FROM ({CATEGORY_MONTH_TOTALS})"

STREAM_RFM_METRICS = f"SELECT * EXCLUDE (recency) FROM ({RFM_METRICS})"

STREAM_STOCK_ALERTS = f"""
SELECT product_id, order_month, stock, units, units - stock AS shortfall
FROM ({MONTHLY_DEMAND}) JOIN ({STOCK_LEVELS}) USING (product_id) WHERE units > stock"""

STREAM_STOCK_ALERT_LOG = f"""
WITH firsts AS (
    SELECT * FROM order_items LEFT JOIN order_item_arrivals USING (order_item_id) WHERE quantity > 0
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id, quantity, unit_price, discount ORDER BY arrived_at, order_item_id) = 1),
running AS (
    SELECT product_id, strftime(order_date, '%Y-%m') AS order_month, stock, order_item_id, arrived_at AS raised_at,
        (sum(quantity) OVER so_far)::BIGINT AS units_at_alert
    FROM firsts JOIN shop_orders USING (order_id) JOIN ({STOCK_LEVELS}) USING (product_id)
    WHERE status = 'completed' AND order_date IS NOT NULL
    WINDOW so_far AS (PARTITION BY product_id, date_trunc('month', order_date) ORDER BY arrived_at, order_item_id))
SELECT * FROM running WHERE units_at_alert > stock
QUALIFY units_at_alert = min(units_at_alert) OVER (PARTITION BY product_id, order_month)"""

STREAM_WEEKLY_ACTIVE_CUSTOMERS = """
SELECT CAST(date_trunc('week', session_date) AS DATE) + 6 AS week_end, count(DISTINCT customer_id) AS active_customers,
       count(*) AS sessions
FROM web_sessions WHERE session_date IS NOT NULL GROUP BY ALL"""

STREAM_SESSION_CONVERSION = """
SELECT session_day, device, count(*) AS sessions, count(*) FILTER (converts) AS converted,
       converted / sessions AS conversion_rate
FROM (SELECT CAST(session_date AS DATE) AS session_day, device,
             EXISTS (FROM shop_orders o WHERE o.customer_id = s.customer_id AND status = 'completed'
                     AND order_date - CAST(session_date AS DATE) BETWEEN 0 AND 7) AS converts
      FROM web_sessions s WHERE customer_id IS NOT NULL AND session_date IS NOT NULL)
GROUP BY session_day, device"""

STREAM_ORDER_STATUS_MIX = f"""
SELECT *, 100 * num_orders / sum(num_orders) OVER (PARTITION BY order_month) AS pct
FROM (SELECT strftime(order_date, '%Y-%m') AS order_month, status, count(*) AS num_orders
      FROM ({UPSERT_ORDERS}) WHERE status IS NOT NULL GROUP BY ALL)"""
