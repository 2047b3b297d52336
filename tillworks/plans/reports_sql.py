"""DuckDB SQL equivalents of the sales reports."""

from tillworks.plans.views_sql import AMOUNT, rounded_quotient

_SALES = f"sum({AMOUNT})"

CATEGORY_REVENUE = f"""
SELECT category, count(DISTINCT order_id) AS num_orders, CAST(round({_SALES}, 2) AS DOUBLE) AS net_revenue,
       {rounded_quotient(_SALES, "count(DISTINCT order_id)", 2)} AS aov
FROM order_items JOIN (SELECT product_id, category FROM products) USING (product_id)
WHERE quantity > 0 GROUP BY category"""

TOP_CUSTOMERS = f"""
SELECT customer_id, name, city, signup_date, CAST(round({_SALES}, 2) AS DOUBLE) AS lifetime_spend
FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
WHERE quantity > 0 GROUP BY ALL ORDER BY lifetime_spend DESC, customer_id LIMIT 20"""

REVENUE_MONTH_OVER_MONTH = f"""
SELECT ym, CAST(round(sales, 2) AS DOUBLE) AS revenue,
       CAST(round(lag(sales) OVER months, 2) AS DOUBLE) AS prev_month_revenue,
       CAST(round(sales - lag(sales) OVER months, 2) AS DOUBLE) AS mom_change
FROM (SELECT strftime(order_date, '%Y-%m') AS ym, {_SALES} AS sales FROM order_items JOIN shop_orders USING (order_id)
      WHERE quantity > 0 AND order_date IS NOT NULL GROUP BY ALL ORDER BY ym DESC LIMIT 24)
WINDOW months AS (ORDER BY ym)"""

CATEGORY_RETURN_RATE = f"""
SELECT category, {rounded_quotient("count(*) FILTER (quantity < 0)", "count(*)", 4)} AS return_rate
FROM order_items JOIN products USING (product_id) GROUP BY category"""

QUARTERLY_ACTIVE_CUSTOMERS = """
SELECT customer_id, count(DISTINCT (year(order_date), quarter(order_date))) AS active_quarters
FROM shop_orders WHERE order_date >= DATE '2024-04-01' GROUP BY customer_id HAVING active_quarters = 3"""

TOP_RATED_PRODUCTS = f"""
SELECT product_id, name, category, {rounded_quotient("sum(rating)", "count(rating)", 2)} AS avg_rating,
       count(*) AS num_reviews
FROM reviews JOIN products USING (product_id)
GROUP BY ALL HAVING num_reviews >= 15 ORDER BY avg_rating DESC, product_id LIMIT 10"""

BUYER_ENGAGEMENT_BY_DEVICE = """
SELECT device,
       CAST(round(CAST(avg(nullif(duration_minutes, 'nan')) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_duration_minutes,
       CAST(round(CAST(avg(pages_viewed) AS DECIMAL(38,9)), 2) AS DOUBLE) AS avg_pages_viewed
FROM web_sessions SEMI JOIN shop_orders USING (customer_id) GROUP BY device"""

PRODUCT_RANK_IN_CATEGORY = f"""
SELECT category, product_id, name, CAST(round(sales, 2) AS DOUBLE) AS revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY sales DESC) AS INT) AS rank_in_category
FROM (SELECT product_id, {_SALES} AS sales FROM order_items WHERE quantity > 0 GROUP BY ALL)
JOIN products USING (product_id)"""

PAYMENT_MIX_BY_COUNTRY = f"""
SELECT country, payment_method, n, {rounded_quotient("n", "sum(n) OVER (PARTITION BY country)", 3)} AS share
FROM (SELECT country, payment_method, count(*) AS n FROM shop_orders JOIN customers USING (customer_id) GROUP BY ALL)"""

MARGIN_BY_COUNTRY_CATEGORY = """
SELECT country, category,
       CAST(round(sum(CAST(quantity AS DECIMAL(20,0)) * (order_items.unit_price - cost) * (1 - discount)), 2) AS DOUBLE)
           AS gross_margin
FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id) JOIN products USING (product_id)
WHERE quantity > 0 GROUP BY ALL"""

_EXPORTED_QUERIES = (
    CATEGORY_REVENUE,
    TOP_CUSTOMERS,
    REVENUE_MONTH_OVER_MONTH,
    CATEGORY_RETURN_RATE,
    QUARTERLY_ACTIVE_CUSTOMERS,
    TOP_RATED_PRODUCTS,
    BUYER_ENGAGEMENT_BY_DEVICE,
    PRODUCT_RANK_IN_CATEGORY,
    PAYMENT_MIX_BY_COUNTRY,
    MARGIN_BY_COUNTRY_CATEGORY,
)

SQL_REPORT_EXPORT = "\nUNION ALL\n".join(
    f"SELECT 'query_{query_number:02d}' AS report, count(*) AS row_count, CAST(NULL AS VARCHAR) AS error FROM ({query})"
    for query_number, query in enumerate(_EXPORTED_QUERIES, start=1)
)
