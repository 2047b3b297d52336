"""DuckDB SQL equivalents of the product jobs, using plain self-joins without pruning."""

from tillworks.plans.incremental_sql import UPSERT_ORDERS
from tillworks.plans.views_sql import LINES

PURCHASE_MATRIX = f"""
SELECT customer_id, product_id, CAST(sum(quantity) AS BIGINT) AS units
FROM ({LINES}) WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL"""

_COSINES = """
normed AS (SELECT *, sqrt(sum(units ** 2) OVER (PARTITION BY product_id)) AS norm FROM matrix),
cosines AS (
    SELECT a.product_id, b.product_id AS neighbour_id, count(*) AS common_buyers,
           least(sum(CAST(a.units AS DOUBLE) * b.units) / (a.norm * b.norm), 1) AS similarity
    FROM normed a JOIN normed b USING (customer_id) WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.norm, b.norm)"""

_WITH_COSINES = f"WITH matrix AS ({PURCHASE_MATRIX}), {_COSINES}"

_TOP_THREE_RECOMMENDATIONS = """
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY round(coalesce(summed, 0), 9) DESC, product_id) AS INT)
           AS rank_no,
       product_id, coalesce(summed, 0) AS score
FROM (SELECT DISTINCT customer_id FROM {owned}) CROSS JOIN (SELECT DISTINCT product_id FROM matrix)
ANTI JOIN {owned} USING (customer_id, product_id)
LEFT JOIN (SELECT customer_id, neighbour_id AS product_id, sum(units * similarity) AS summed
           FROM {owned} JOIN cosines USING (product_id) GROUP BY 1, 2) USING (customer_id, product_id)
QUALIFY rank_no <= 3"""

PRODUCT_SIMILARITY = f"""{_WITH_COSINES}
SELECT product_id AS product_a, neighbour_id AS product_b, similarity FROM cosines WHERE product_id < neighbour_id"""

TOP_SIMILAR_PRODUCTS = f"""{_WITH_COSINES}
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY round(similarity, 9) DESC, neighbour_id) AS INT)
           AS rank_no,
       neighbour_id, similarity, common_buyers
FROM cosines QUALIFY rank_no <= 20"""

RECOMMEND_PRODUCTS = (
    f"{_WITH_COSINES} {_TOP_THREE_RECOMMENDATIONS.format(owned='matrix')}"
)

RECOMMEND_FROM_EARLIER_RUN = f"""{_WITH_COSINES},
updated AS (
    FROM ({PURCHASE_MATRIX.replace("shop_orders", f"({UPSERT_ORDERS})")}) SEMI JOIN order_updates USING (customer_id))
{_TOP_THREE_RECOMMENDATIONS.format(owned="updated")}"""

RECOMMEND_FROM_SAVED_NEIGHBOURS = f"""
WITH owned AS ({PURCHASE_MATRIX}),
scores AS (
    SELECT customer_id, neighbour_id AS product_id, sum(units * similarity) AS score
    FROM owned JOIN ({TOP_SIMILAR_PRODUCTS}) USING (product_id) GROUP BY 1, 2),
lists AS (
    SELECT customer_id, list(product_id ORDER BY round(score, 9) DESC, product_id)[:3] AS ids,
           first(score ORDER BY round(score, 9) DESC, product_id) AS best_score
    FROM scores ANTI JOIN owned USING (customer_id, product_id) GROUP BY customer_id)
SELECT customer_id, coalesce(ids, []) AS product_ids, best_score
FROM (SELECT DISTINCT customer_id FROM owned) LEFT JOIN lists USING (customer_id)"""

RECOMMENDATION_HIT_RATE = f"""
WITH bought AS (SELECT * FROM ({LINES}) WHERE quantity > 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL),
matrix AS (
    SELECT customer_id, product_id, sum(quantity) AS units FROM bought WHERE order_date < '2024-10-01' GROUP BY ALL),
{_COSINES},
novel AS (
    SELECT DISTINCT customer_id, product_id FROM bought
    SEMI JOIN matrix USING (customer_id) ANTI JOIN matrix owned USING (customer_id, product_id)
    WHERE order_date >= '2024-10-01'),
offers AS (
    SELECT 'similarity' AS method, customer_id, product_id FROM ({_TOP_THREE_RECOMMENDATIONS.format(owned="matrix")})
    UNION ALL
    SELECT 'popularity', customer_id, product_id
    FROM (SELECT DISTINCT customer_id FROM novel) CROSS JOIN (SELECT product_id, count(*) AS n FROM matrix GROUP BY ALL)
    ANTI JOIN matrix USING (customer_id, product_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_id) <= 3)
SELECT method, customers, hits, hits / nullif(customers, 0) AS hit_rate
FROM (SELECT method, (SELECT count(DISTINCT customer_id) FROM novel) AS customers, count(DISTINCT customer_id) AS hits
      FROM (VALUES ('similarity'), ('popularity')) methods(method)
      LEFT JOIN (SELECT * FROM offers JOIN novel USING (customer_id, product_id)) USING (method) GROUP BY method)"""

PRODUCT_FAMILIES = f"""
WITH RECURSIVE matrix AS ({PURCHASE_MATRIX}), {_COSINES},
links AS MATERIALIZED (SELECT product_id, neighbour_id FROM cosines WHERE round(similarity, 9) >= 0.5),
reach(product_id, reached) AS (
    SELECT DISTINCT product_id, product_id FROM matrix
    UNION
    SELECT reach.product_id, neighbour_id FROM reach JOIN links ON links.product_id = reached)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.product_id = reach.product_id) AS links
FROM reach GROUP BY product_id"""


def _extend_itemsets_sql(itemsets_cte: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT order_id, list_append(ids, product_id) AS ids, chance * share AS chance,
               count(*) OVER (PARTITION BY {itemsets_cte}.ids, product_id) AS n
        FROM {itemsets_cte} JOIN members USING (order_id) WHERE product_id > {itemsets_cte}.ids[-1])
    WHERE n >= 20"""


FREQUENT_PRODUCT_SETS = f"""
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM ({LINES}) WHERE quantity > 0 AND product_id IS NOT NULL),
total AS (SELECT count(DISTINCT order_id) AS baskets FROM baskets),
members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) / total.baskets AS share FROM baskets, total),
singles AS (SELECT order_id, [product_id] AS ids, share AS chance FROM members),
pairs AS ({_extend_itemsets_sql("singles")}), triples AS ({_extend_itemsets_sql("pairs")}), quadruples AS ({_extend_itemsets_sql("triples")})
SELECT DISTINCT ids AS product_ids, n AS num_orders, n / baskets AS support, n / baskets / chance AS lift
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples), total"""

PRODUCT_SCORECARD = f"""
SELECT product_id, category, CAST(coalesce(sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(returned, 0) AS BIGINT) AS units_returned, coalesce(people, 0) AS buyers,
       CAST(coalesce(revenue, 0) AS DOUBLE) AS net_revenue,
       CAST(coalesce(revenue, 0) - cost * (units_sold - units_returned) AS DOUBLE) AS margin,
       coalesce(n, 0) AS num_reviews, avg_rating, stock, CAST(dearest - cost AS DOUBLE) AS cost_gap
FROM products
LEFT JOIN (SELECT product_id, sum(quantity) FILTER (quantity > 0) AS sold,
                  -sum(quantity) FILTER (quantity < 0) AS returned,
                  count(DISTINCT customer_id) FILTER (quantity > 0) AS people, sum(amount) AS revenue
           FROM ({LINES}) GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT product_id, count(*) AS n, avg(rating) AS avg_rating FROM reviews GROUP BY ALL) USING (product_id)
LEFT JOIN (SELECT sku AS product_id, min(in_stock_units) AS stock, max(supplier_cost) AS dearest
           FROM supplier_catalog GROUP BY ALL) USING (product_id)"""

REVIEW_TERM_RATINGS = r"""
SELECT category, term, count(*) AS num_reviews, avg(rating) AS avg_rating, category_avg_rating
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(review_text), '\p{L}+'))) AS term
      FROM (SELECT category, rating, review_text, avg(rating) OVER (PARTITION BY category) AS category_avg_rating
            FROM reviews JOIN products USING (product_id)
            WHERE review_text IS NOT NULL AND rating IS NOT NULL AND category IS NOT NULL))
GROUP BY ALL HAVING num_reviews >= 15"""
