"""DuckDB SQL stating what the operator jobs return, over views named after the landed tables."""

from vitrine.plans.equivalent_sql import (
    CENTS_PRICE,
    CLEAN_EVENTS_SQL,
    DAY_ORDERS_SQL,
    ENRICH_ORDERS_SQL,
    EXACT_PRICE,
    VALID_PURCHASE,
)

WITH_CLEAN = f"WITH clean AS ({CLEAN_EVENTS_SQL})"

# Landed columns; the arrival instant as a UTC timestamp without zone, as Spark returns it.
LANDED = ("event_id, event_type, user_id, session_id, city, product_id, category, price, "
          "quantity, order_id, order_total, delivery_status, event_time, event_time_iso, dt, "
          "timezone('UTC', arrival_time) AS arrival_time")

FILTER_REQUIRED_FIELDS_SQL = f"""
SELECT {LANDED} FROM shop_events
WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
"""

FILTER_EVENT_TYPE_SQL = """
SELECT event_id, event_type, user_id, order_id, delivery_status, event_time, dt
FROM shop_events WHERE event_type = 'delivery_update'
"""

FILTER_VALID_PURCHASES_SQL = f"{WITH_CLEAN} SELECT * FROM clean WHERE {VALID_PURCHASE}"

FILTER_PRESENT_DIMENSION_SQL = """
SELECT event_id, event_type, product_id, category, dt FROM shop_events WHERE category IS NOT NULL
"""

FILTER_AFTER_AGGREGATE_SQL = f"""
{WITH_CLEAN},
g AS (
  SELECT dt, user_id, COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
         SUM(CASE WHEN event_type = 'add_to_cart' THEN {EXACT_PRICE} * quantity END) AS v
  FROM clean GROUP BY dt, user_id)
SELECT dt, user_id, cart_adds, CAST(round(v, 2) AS DOUBLE) AS cart_value
FROM g WHERE cart_adds > 0 AND v >= 200
"""

PROJECT_RENAME_SQL = """
SELECT event_id, event_type AS type, price AS amount, '2025-11-28' AS run_day FROM shop_events
"""

FILL_NULLS_SQL = """
SELECT event_id, CAST(COALESCE(quantity, 0) AS INTEGER) AS quantity,
       COALESCE(price, 0.0) AS price, COALESCE(delivery_status, 'sem_atualizacao') AS delivery_status
FROM shop_events
"""

CASE_WHEN_SQL = """
SELECT event_id, CASE WHEN delivery_status = 'atrasado' THEN 1 ELSE 0 END AS delayed,
       CASE WHEN event_type = 'add_to_cart' THEN price * quantity ELSE 0.0 END AS added_value
FROM shop_events
"""

SAFE_RATIO_SQL = """
SELECT event_id, CASE WHEN order_total = 0 THEN NULL ELSE price / order_total END AS share
FROM shop_events
"""

ROUND_MEASURES_SQL = """
SELECT event_id,
       CAST(CAST(CAST(price AS VARCHAR) AS DECIMAL(24,2)) AS DOUBLE) AS price_2,
       CASE WHEN order_total = 0 THEN NULL
            ELSE CAST(CAST(CAST(price / order_total AS VARCHAR) AS DECIMAL(30,4)) AS DOUBLE)
       END AS share_4
FROM shop_events
"""

LINE_AMOUNT_SQL = f"""
SELECT event_id, CAST({CENTS_PRICE} * quantity AS DOUBLE) AS amount
FROM shop_events WHERE price IS NOT NULL AND quantity IS NOT NULL
"""

LEFT_JOIN_AGGREGATES_SQL = f"""
{WITH_CLEAN},
p AS (SELECT * FROM clean WHERE {VALID_PURCHASE}),
l AS (SELECT dt, category, CAST(SUM({CENTS_PRICE} * quantity) AS DOUBLE) AS revenue,
             CAST(SUM(quantity) AS BIGINT) AS items_sold FROM p GROUP BY dt, category),
r AS (SELECT dt, category, COUNT(DISTINCT order_id) AS orders FROM p
      WHERE category IS NOT NULL GROUP BY dt, category)
SELECT l.dt, l.category, l.revenue, l.items_sold, r.orders
FROM l LEFT JOIN r ON l.dt = r.dt AND l.category = r.category
"""

ANTI_JOIN_NON_BUYERS_SQL = f"""
{WITH_CLEAN},
holders AS (SELECT DISTINCT dt, user_id, city FROM clean WHERE event_type = 'add_to_cart'),
buyers AS (SELECT DISTINCT dt, user_id FROM clean WHERE {VALID_PURCHASE})
SELECT h.dt, h.user_id, h.city FROM holders h
WHERE NOT EXISTS (SELECT 1 FROM buyers b WHERE b.dt = h.dt AND b.user_id = h.user_id)
"""

ENRICH_ORDERS_JOB_SQL = f"{WITH_CLEAN} SELECT * FROM ({ENRICH_ORDERS_SQL})"

DEDUP_BY_KEY_SQL = f"""
SELECT {LANDED} FROM (
  SELECT *, row_number() OVER (
      PARTITION BY dt, event_id
      ORDER BY event_time ASC NULLS FIRST, event_type ASC NULLS FIRST, user_id ASC NULLS FIRST,
               session_id ASC NULLS FIRST, city ASC NULLS FIRST, product_id ASC NULLS FIRST,
               category ASC NULLS FIRST, price ASC NULLS FIRST, quantity ASC NULLS FIRST,
               order_id ASC NULLS FIRST, order_total ASC NULLS FIRST,
               delivery_status ASC NULLS FIRST, event_time_iso ASC NULLS FIRST,
               arrival_time ASC NULLS FIRST) AS survivor
  FROM shop_events) WHERE survivor = 1
"""

DISTINCT_ROWS_SQL = f"{WITH_CLEAN} SELECT DISTINCT dt, user_id, city FROM clean WHERE event_type = 'add_to_cart'"

SUM_BY_KEY_SQL = f"""
{WITH_CLEAN}
SELECT dt, category, CAST(SUM({CENTS_PRICE} * quantity) AS DOUBLE) AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS items_sold
FROM clean WHERE {VALID_PURCHASE} GROUP BY dt, category
"""

COUNT_DISTINCT_ORDERS_SQL = f"""
{WITH_CLEAN}
SELECT dt, category, COUNT(DISTINCT order_id) AS orders
FROM clean WHERE {VALID_PURCHASE} GROUP BY dt, category
"""

PIVOT_EVENT_COUNTS_SQL = f"""
{WITH_CLEAN}
SELECT dt, category,
       NULLIF(COUNT(*) FILTER (WHERE event_type = 'view'), 0) AS view,
       NULLIF(COUNT(*) FILTER (WHERE event_type = 'add_to_cart'), 0) AS add_to_cart,
       NULLIF(COUNT(*) FILTER (WHERE event_type = 'purchase'), 0) AS purchase
FROM clean WHERE category IS NOT NULL GROUP BY dt, category
"""

COUNT_BY_KEY_SQL = f"{WITH_CLEAN} SELECT dt, city, COUNT(*) AS events FROM clean GROUP BY dt, city"

COLLAPSE_ORDER_LINES_SQL = f"""
{WITH_CLEAN}
SELECT dt, order_id, MIN(city) AS city, MAX(order_total) AS order_value, COUNT(*) AS lines
FROM clean WHERE {VALID_PURCHASE} GROUP BY dt, order_id
"""

EVER_FLAG_SQL = f"""
{WITH_CLEAN}
SELECT dt, order_id, MAX(CASE WHEN delivery_status = 'atrasado' THEN 1 ELSE 0 END) AS delayed
FROM clean WHERE event_type = 'delivery_update' AND order_id IS NOT NULL GROUP BY dt, order_id
"""

MULTI_KEY_SUMMARY_SQL = f"""
{WITH_CLEAN}
SELECT dt, city, event_type, COUNT(*) AS events, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM({CENTS_PRICE} * quantity) AS DOUBLE) AS value
FROM clean GROUP BY dt, city, event_type
"""

FILTERED_COUNTS_SQL = """
SELECT dt, product_id,
       COUNT(*) FILTER (WHERE event_type = 'view') AS views,
       COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM shop_events WHERE product_id IS NOT NULL GROUP BY dt, product_id
"""

CONDITIONAL_SUM_SQL = f"""
SELECT dt, user_id,
       CAST(round(COALESCE(SUM(CASE WHEN event_type = 'add_to_cart' AND price IS NOT NULL
                                     AND quantity IS NOT NULL
                                    THEN {EXACT_PRICE} * quantity END), 0), 2) AS DOUBLE)
           AS added_value
FROM shop_events WHERE user_id IS NOT NULL GROUP BY dt, user_id
"""

MAX_STRING_SQL = """
SELECT dt, user_id, MAX(city) AS city FROM shop_events WHERE user_id IS NOT NULL GROUP BY dt, user_id
"""

LATEST_PER_KEY_SQL = f"""
{WITH_CLEAN}
SELECT dt, order_id, delivery_status, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, order_id ORDER BY event_time DESC, event_id DESC) AS r
  FROM clean WHERE event_type = 'delivery_update' AND order_id IS NOT NULL)
WHERE r = 1
"""

COUNT_ROWS_SQL = """
SELECT 'shop_events' AS table_name, COUNT(*) AS rows FROM shop_events
UNION ALL SELECT 'log_lines', COUNT(*) FROM log_lines
UNION ALL SELECT 'topic_records', COUNT(*) FROM topic_records
UNION ALL SELECT 'alert_puts', COUNT(*) FROM alert_puts
"""


def sort_report_sql(abandonment_sql: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY dt ASC, abandonment_rate DESC NULLS LAST,
                                        city ASC NULLS FIRST) AS INTEGER) AS position,
       dt, city, users_with_cart, users_abandoned, abandonment_rate
FROM ({abandonment_sql})
"""


def preview_rows_sql(delivery_sql: str, n: int = 20) -> str:
    return f"""
SELECT * FROM ({delivery_sql})
ORDER BY dt ASC NULLS FIRST, city ASC NULLS FIRST, current_status ASC NULLS FIRST LIMIT {n}
"""


DAY_ORDERS_JOB_SQL = f"{WITH_CLEAN} SELECT * FROM ({DAY_ORDERS_SQL})"
