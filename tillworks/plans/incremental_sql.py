"""DuckDB reference queries for the incremental jobs, computed as full rebuilds."""

from tillworks.plans.views_sql import CATEGORY_MONTH_TOTALS

UPSERT_ORDERS = """
SELECT *, CAST(NULL AS TIMESTAMP) AS changed_at FROM shop_orders ANTI JOIN order_updates USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_date, status, payment_method, changed_at FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT is_deleted"""

_UPDATED_CATEGORY_MONTH_TOTALS = CATEGORY_MONTH_TOTALS.replace(
    "shop_orders", f"({UPSERT_ORDERS})"
)

REFRESH_CATEGORY_MONTH_REVENUE = f"""
SELECT category, order_month, CAST(coalesce(earlier.net_revenue, 0) AS DOUBLE) AS previous_revenue,
       CAST(coalesce(later.net_revenue, 0) AS DOUBLE) AS net_revenue,
       coalesce(earlier.net_revenue, 0) <> coalesce(later.net_revenue, 0) AS restated
FROM ({CATEGORY_MONTH_TOTALS}) earlier FULL JOIN ({_UPDATED_CATEGORY_MONTH_TOTALS}) later USING (category, order_month)"""

ORDER_HISTORY = """
WITH versions AS (
    SELECT * FROM shop_orders UNION ALL BY NAME
    (FROM order_updates QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY update_id DESC) = 1)),
states AS (
    SELECT *, IF(is_deleted, NULL, json_array(customer_id, order_date, status, payment_method)::VARCHAR) AS state
    FROM versions),
turns AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST))
SELECT order_id, (count(state) OVER so_far)::INT AS version_no, customer_id, order_date, status, payment_method,
       changed_at AS valid_from, lead(changed_at) OVER so_far AS valid_to
FROM turns WINDOW so_far AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST) QUALIFY state IS NOT NULL"""
