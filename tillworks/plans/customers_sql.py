"""DuckDB reference queries for the customer analytics jobs."""

from tillworks.plans.cleaning_sql import CLEAN_CUSTOMERS
from tillworks.plans.products_sql import PURCHASE_MATRIX
from tillworks.plans.views_sql import LINES, exact_percentiles, rounded_quotient


def _quintile_score_sql(measure: str) -> str:
    """Build SQL for the quintile score per ``snapshot``, comparing each value's max rank with the cutoff ranks."""
    max_rank = f"count(*) OVER (PARTITION BY snapshot ORDER BY {measure})"
    cutoff_indicators = [
        f"CAST(5 * ({max_rank} - 1) >= {k} * (count(*) OVER (PARTITION BY snapshot) - 1) AS INT)"
        for k in (1, 2, 3, 4)
    ]
    return f"(1 + {' + '.join(cutoff_indicators)})"


def _segments_sql(metrics_sql: str) -> str:
    return f"""
    SELECT *, r_score + f_score + m_score AS rfm_score,
           ['Lost', 'Lost', 'At Risk', 'Loyal', 'Champions'][(rfm_score + 2) // 3] AS segment
    FROM (SELECT *, 6 - {_quintile_score_sql("recency")} AS r_score, {_quintile_score_sql("frequency")} AS f_score,
                 {_quintile_score_sql("monetary")} AS m_score
          FROM ({metrics_sql}))"""


_METRICS = f"""
WITH lines AS ({LINES})
SELECT 0 AS snapshot, customer_id, max(order_date) AS last_order_date, count(DISTINCT order_id) AS frequency,
       coalesce(sum(amount), 0) AS monetary,
       CAST((SELECT max(order_date) FROM lines) - max(order_date) + 1 AS INT) AS recency
FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING last_order_date IS NOT NULL"""

_SEGMENTS = _segments_sql(_METRICS)
_OUTPUT_COLUMNS = "* EXCLUDE (snapshot) REPLACE (CAST(monetary AS DOUBLE) AS monetary)"

RFM_METRICS = f"SELECT {_OUTPUT_COLUMNS} FROM ({_METRICS})"

QUINTILE_SCORES = f"SELECT customer_id, r_score, f_score, m_score FROM ({_SEGMENTS})"

RFM_SEGMENTS = f"SELECT {_OUTPUT_COLUMNS} FROM ({_SEGMENTS})"

SEGMENT_SIZES = (
    f"SELECT segment, count(*) AS customers FROM ({_SEGMENTS}) GROUP BY segment"
)

SEGMENT_REVENUE = f"""
SELECT segment, count(*) AS customers, CAST(sum(monetary) AS DOUBLE) AS revenue,
       row_number() OVER (ORDER BY sum(monetary) DESC, segment) = 1 AS is_top
FROM ({_SEGMENTS}) GROUP BY segment"""

SEGMENT_DEMOGRAPHICS = f"""
SELECT segment, {rounded_quotient("sum(age)", "count(*)", 2)} AS avg_age,
       first(country ORDER BY compatriots DESC, country) AS top_country,
       {rounded_quotient("count(*) FILTER (gender = 'F')", "count(*)", 2)} AS pct_female
FROM (SELECT *, count(country) OVER (PARTITION BY segment, country) AS compatriots
      FROM ({_SEGMENTS}) JOIN ({CLEAN_CUSTOMERS}) USING (customer_id))
GROUP BY segment"""

QUINTILE_AGREEMENT = f"""
WITH scored AS ({_SEGMENTS})
SELECT count(*) AS customers,
       count(*) FILTER (m_score = greatest(1, len(list_filter(list_distinct(edges), lambda e: e < 100 * monetary))))
           AS agreeing,
       agreeing / nullif(count(*), 0) AS agreement
FROM scored, (SELECT {exact_percentiles("scored", "monetary", "[0, 20, 40, 60, 80, 100]")} AS edges)"""

_SNAPSHOTS = f"""
WITH lines AS (SELECT * FROM ({LINES}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT snapshot, customer_id, snapshot - max(order_date) + 1 AS recency, count(DISTINCT order_id) AS frequency,
       coalesce(sum(amount), 0) AS monetary
FROM (SELECT max(order_date) AS snapshot FROM lines GROUP BY year(order_date), quarter(order_date))
JOIN lines ON order_date <= snapshot GROUP BY snapshot, customer_id"""

SEGMENT_MIGRATION = f"""
SELECT strftime(snapshot, '%Y') || '-Q' || quarter(snapshot) AS quarter, from_segment, segment AS to_segment,
       count(*) AS customers
FROM (SELECT *, lag(segment, 1, 'New') OVER (PARTITION BY customer_id ORDER BY snapshot) AS from_segment
      FROM ({_segments_sql(_SNAPSHOTS)}))
GROUP BY ALL"""

COHORT_RETENTION = f"""
WITH lines AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date,
           strftime(first_date, '%Y-%m') AS cohort_month
    FROM ({LINES}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT cohort_month, CAST(date_diff('month', first_date, order_date) AS INT) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS net_revenue
FROM lines
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL) USING (cohort_month)
GROUP BY 1, 2, 3"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
SELECT customer_id, CAST(spend AS DOUBLE) AS monetary, row_number() OVER ranking AS rank_no,
       sum(spend) OVER ranking / sum(spend) OVER () AS cumulative_share
FROM (SELECT customer_id, sum(amount) AS spend
      FROM ({LINES}) WHERE customer_id IS NOT NULL GROUP BY ALL HAVING spend > 0)
WINDOW ranking AS (ORDER BY spend DESC, customer_id)"""

CUSTOMER_PROFILE = f"""
SELECT customer_id, country, segment, coalesce(frequency, 0) AS frequency,
       CAST(coalesce(monetary, 0) AS DOUBLE) AS monetary, top_category, coalesce(visits, 0) AS sessions, last_session,
       top_device, coalesce(written, 0) AS num_reviews, avg_rating
FROM customers
LEFT JOIN ({_SEGMENTS}) USING (customer_id)
LEFT JOIN (SELECT DISTINCT ON (customer_id) customer_id, category AS top_category
           FROM ({PURCHASE_MATRIX}) JOIN products USING (product_id) WHERE category IS NOT NULL
           GROUP BY customer_id, category ORDER BY sum(units) DESC, category) USING (customer_id)
LEFT JOIN (SELECT DISTINCT ON (customer_id) customer_id, device AS top_device FROM web_sessions WHERE device IS NOT NULL
           GROUP BY customer_id, device ORDER BY count(*) DESC, device) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS visits, max(session_date) AS last_session FROM web_sessions GROUP BY ALL)
          USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS written, avg(rating) AS avg_rating FROM reviews GROUP BY ALL)
          USING (customer_id)"""

_BUYER_RATINGS = f"""
SELECT frequency, frequency > 1 AS is_repeat_purchaser, avg(reviews.rating) AS rating
FROM ({_METRICS}) JOIN reviews USING (customer_id) WHERE reviews.rating IS NOT NULL GROUP BY customer_id, frequency"""

RATING_VS_REPEAT_PURCHASE = f"""
SELECT count(*) AS customers,
       CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT frequency) > 1
            THEN corr(rating, frequency) END AS correlation,
       avg(rating) FILTER (frequency = 1) AS one_time_avg_rating,
       avg(rating) FILTER (frequency > 1) AS repeat_avg_rating
FROM ({_BUYER_RATINGS})"""

RATING_FREQUENCY_CORRELATION = (
    f"SELECT customers, correlation FROM ({RATING_VS_REPEAT_PURCHASE})"
)

RATING_BY_REPEAT_GROUP = f"""
SELECT is_repeat_purchaser, count(*) AS customers, avg(rating) AS avg_rating FROM ({_BUYER_RATINGS}) GROUP BY ALL"""

RATING_BOX_STATS = f"""
SELECT is_repeat_purchaser, count(*) AS customers, q[1] AS q1, q[2] AS median, q[3] AS q3,
       least(q[1], min(rating) FILTER (inside)) AS whisker_low,
       greatest(q[3], max(rating) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (SELECT *, quantile_cont(rating, [0.25, 0.5, 0.75]) OVER (PARTITION BY is_repeat_purchaser) AS q,
             rating BETWEEN 2.5 * q[1] - 1.5 * q[3] - 1e-9 AND 2.5 * q[3] - 1.5 * q[1] + 1e-9 AS inside
      FROM ({_BUYER_RATINGS}))
GROUP BY is_repeat_purchaser, q"""

WEEKLY_ACTIVE_CUSTOMERS = """
WITH visits AS (SELECT CAST(date_trunc('week', session_date) AS DATE) + 6 AS sunday, customer_id FROM web_sessions)
SELECT sunday AS session_date, count(DISTINCT customer_id) AS active_customers
FROM (SELECT CAST(unnest(generate_series(min(sunday), max(sunday), INTERVAL 7 DAY)) AS DATE) AS sunday FROM visits)
LEFT JOIN visits USING (sunday) GROUP BY ALL"""

DEVICE_COUNTRY_CONVERSION = """
SELECT device, country, count(DISTINCT customer_id) AS session_customers, count(DISTINCT buyer) AS purchasers,
       purchasers / session_customers AS conversion_rate, device || ' / ' || country AS label
FROM web_sessions JOIN customers USING (customer_id)
LEFT JOIN (SELECT DISTINCT customer_id AS buyer FROM shop_orders WHERE status = 'completed') ON buyer = customer_id
WHERE device IS NOT NULL AND country IS NOT NULL
GROUP BY device, country HAVING session_customers >= 20 ORDER BY conversion_rate DESC, device, country LIMIT 10"""

ORDER_SESSION_ATTRIBUTION = """
SELECT order_id, session_id, device, CAST(order_date - CAST(session_date AS DATE) AS INT) AS days_before,
       count(session_id) OVER (PARTITION BY order_id) AS sessions_before
FROM shop_orders o
LEFT JOIN web_sessions s ON s.customer_id = o.customer_id
     AND CAST(session_date AS DATE) BETWEEN order_date - 7 AND order_date
WHERE status = 'completed'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY session_date DESC, session_id DESC) = 1"""
