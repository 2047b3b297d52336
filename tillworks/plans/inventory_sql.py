"""DuckDB reference queries for the demand and inventory jobs.

Normal tail probabilities are tested in Python because DuckDB has no normal survival function.
"""

from tillworks.plans.views_sql import LINES, fit_linear_trends, forecast_columns

MONTHLY_DEMAND = f"""
SELECT product_id, order_month, CAST(sum(quantity) AS BIGINT) AS units
FROM ({LINES}) WHERE quantity > 0 AND product_id IS NOT NULL AND order_month IS NOT NULL GROUP BY ALL"""

DEMAND_STATS = f"""
SELECT product_id, CAST(count(*) AS INT) AS selling_months, avg(units) AS mean_demand, stddev_samp(units) AS std_demand
FROM ({MONTHLY_DEMAND}) GROUP BY ALL HAVING count(*) > 1"""

STOCK_LEVELS = "SELECT sku AS product_id, min(in_stock_units) AS stock FROM supplier_catalog GROUP BY ALL"

REORDER_POINTS = f"""
SELECT *, CAST(round(CAST(mean_demand + 1.65 * std_demand AS DECIMAL(38,9)), 1) AS DOUBLE) AS recommended_reorder_point
FROM ({STOCK_LEVELS}) JOIN ({DEMAND_STATS}) USING (product_id)"""

_DEMAND_SERIES = """
SELECT spans.product_id AS series, x, coalesce(units, 0) AS y
FROM (SELECT *, unnest(range(date_diff('month', start, (SELECT max(month) FROM demand)) + 1)) AS x FROM starts) spans
LEFT JOIN demand ON demand.product_id = spans.product_id AND month = start + to_months(CAST(x AS INT))"""

PRODUCT_DEMAND_FORECAST = f"""
WITH demand AS (SELECT *, CAST(order_month || '-01' AS DATE) AS month FROM ({MONTHLY_DEMAND})),
starts AS (SELECT product_id, min(month) AS start FROM demand GROUP BY ALL)
SELECT product_id, forecast_month, IF(abs(point_forecast) < 1e-6, 0, point_forecast) AS point_forecast,
       IF(abs(lower_95) < 1e-6, 0, lower_95) AS lower_95, IF(abs(upper_95) < 1e-6, 0, upper_95) AS upper_95
FROM (SELECT product_id, strftime(start + to_months(CAST(n + range AS INT)), '%Y-%m') AS forecast_month,
             {forecast_columns("(n + range)")}
      FROM ({fit_linear_trends(_DEMAND_SERIES)}) JOIN starts ON product_id = series, range(2) WHERE n >= 3)"""

REORDER_POINT_BACKTEST = f"""
SELECT product_id, count(*)::INT AS months_judged, (count(*) FILTER (units <= point))::INT AS months_covered,
       months_covered / months_judged AS coverage, sum(greatest(units - point, 0))::DOUBLE AS units_short
FROM (SELECT *, round((avg(units) OVER earlier + 1.65 * stddev_samp(units) OVER earlier)::DECIMAL(38,9), 1) AS point
      FROM ({MONTHLY_DEMAND}) SEMI JOIN ({STOCK_LEVELS}) USING (product_id)
      WINDOW earlier AS (PARTITION BY product_id ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE point IS NOT NULL GROUP BY product_id"""
