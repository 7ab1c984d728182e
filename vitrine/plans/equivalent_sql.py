"""DuckDB SQL stating what the plans return, over views named after the landed tables.

The tests run these statements next to the Spark jobs and compare the results.
Fragments shared by several statements are defined once here.
"""

# Title case of each space-separated word after trimming spaces (DuckDB has no initcap).
TITLE_CASE_CITY = ("array_to_string(list_transform(string_split(trim(city), ' '), "
                   "lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')")

# A double rounded half up to cents through its shortest decimal text.
CENTS_PRICE = "CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2))"
# A double's decimal value, unrounded.
EXACT_PRICE = "CAST(CAST(price AS VARCHAR) AS DECIMAL(24,8))"

VALID_PURCHASE = "event_type = 'purchase' AND price IS NOT NULL AND quantity IS NOT NULL"

LANDED_ORDER = ("event_type", "user_id", "session_id", "city", "product_id", "category",
                "price", "quantity", "order_id", "order_total", "delivery_status",
                "event_time_iso")


def clean_events_sql(source: str = "shop_events", extra_order: tuple[str, ...] = ("arrival_time",)) -> str:
    """One row per (dt, event_id) with the fixed survivor, normalised, with the UTC hour."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ("event_time",) + LANDED_ORDER + extra_order)
    return f"""
SELECT event_id, event_type, user_id, session_id, {TITLE_CASE_CITY} AS city, product_id,
       lower(trim(category)) AS category, price, quantity, order_id, order_total,
       delivery_status, event_time, event_time_iso,
       CAST(((event_time % 86400000) + 86400000) % 86400000 // 3600000 AS INTEGER) AS hour, dt
FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, event_id ORDER BY {order}) AS survivor
  FROM {source}
  WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_time IS NOT NULL
) WHERE survivor = 1
"""


CLEAN_EVENTS_SQL = clean_events_sql()

ETL_AUDIT_SQL = """
SELECT dt, raw, kept, raw - kept AS discarded FROM (
  SELECT dt, COUNT(*) AS raw,
         COUNT(DISTINCT CASE WHEN event_id IS NOT NULL AND event_type IS NOT NULL
                             AND event_time IS NOT NULL THEN event_id END) AS kept
  FROM shop_events GROUP BY dt)
"""


def half_up(num: str, den: str, scale: int) -> str:
    """Exact half-up ratio of non-negative integers as a double; null for a zero divisor."""
    f = 10 ** scale
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"CAST((2 * ({num}) * {f} + ({den})) // (2 * ({den})) AS DOUBLE) / {f} END")


def revenue_by_category_sql(clean: str = CLEAN_EVENTS_SQL) -> str:
    return f"""
WITH clean AS ({clean}),
g AS (
  SELECT dt, category, SUM({CENTS_PRICE} * quantity) AS rev, SUM(quantity) AS items,
         COUNT(DISTINCT order_id) AS orders
  FROM clean WHERE {VALID_PURCHASE} GROUP BY dt, category)
SELECT dt, category, CAST(rev AS DOUBLE) AS revenue, CAST(items AS BIGINT) AS items_sold,
       CAST(orders AS BIGINT) AS orders,
       CASE WHEN items = 0 THEN NULL
            ELSE (CASE WHEN rev < 0 THEN -1 ELSE 1 END)
                 * CAST((2 * abs(CAST(rev * 100 AS BIGINT)) + items) // (2 * items) AS DOUBLE) / 100
       END AS avg_item_price
FROM g
"""


REVENUE_BY_CATEGORY_SQL = revenue_by_category_sql()

def conversion_funnel_sql(clean: str = CLEAN_EVENTS_SQL) -> str:
    return f"""
WITH clean AS ({clean}),
g AS (
  SELECT dt, category,
         COUNT(*) FILTER (WHERE event_type = 'view') AS views,
         COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
         COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM clean WHERE category IS NOT NULL GROUP BY dt, category)
SELECT dt, category, views, cart_adds, purchases,
       {half_up('cart_adds', 'views', 4)} AS view_to_cart_rate,
       {half_up('purchases', 'cart_adds', 4)} AS cart_to_purchase_rate
FROM g
"""


CONVERSION_FUNNEL_SQL = conversion_funnel_sql()

def cart_abandonment_by_city_sql(clean: str = CLEAN_EVENTS_SQL) -> str:
    return f"""
WITH clean AS ({clean}),
holders AS (SELECT DISTINCT dt, user_id, city FROM clean WHERE event_type = 'add_to_cart'),
buyers AS (SELECT DISTINCT dt, user_id FROM clean WHERE {VALID_PURCHASE} AND user_id IS NOT NULL),
g AS (
  SELECT h.dt, h.city, COUNT(*) AS users_with_cart,
         COUNT(*) FILTER (WHERE b.user_id IS NULL) AS users_abandoned
  FROM holders h LEFT JOIN buyers b ON h.dt = b.dt AND h.user_id = b.user_id
  GROUP BY h.dt, h.city)
SELECT dt, city, users_with_cart, users_abandoned,
       {half_up('users_abandoned', 'users_with_cart', 4)} AS abandonment_rate
FROM g
"""


CART_ABANDONMENT_BY_CITY_SQL = cart_abandonment_by_city_sql()

DAY_ORDERS_SQL = f"""
SELECT dt, order_id, MIN(city) AS city, MAX(order_total) AS order_value
FROM clean WHERE {VALID_PURCHASE} GROUP BY dt, order_id
"""

ORDER_UPDATES_SQL = """
SELECT dt, order_id, delivery_status AS current_status, delayed FROM (
  SELECT dt, order_id, delivery_status,
         MAX(CASE WHEN delivery_status = 'atrasado' THEN 1 ELSE 0 END)
             OVER (PARTITION BY dt, order_id) AS delayed,
         row_number() OVER (PARTITION BY dt, order_id ORDER BY event_time DESC, event_id DESC) AS r
  FROM clean WHERE event_type = 'delivery_update' AND order_id IS NOT NULL)
WHERE r = 1
"""

ENRICH_ORDERS_SQL = f"""
SELECT o.dt, o.order_id, o.city, o.order_value,
       CASE WHEN u.order_id IS NULL THEN 'sem_atualizacao' ELSE u.current_status END
           AS current_status,
       CAST(COALESCE(u.delayed, 0) AS INTEGER) AS delayed
FROM ({DAY_ORDERS_SQL}) o
LEFT JOIN ({ORDER_UPDATES_SQL}) u ON o.dt = u.dt AND o.order_id = u.order_id
"""

def delivery_status_by_city_sql(clean: str = CLEAN_EVENTS_SQL) -> str:
    return f"""
WITH clean AS ({clean})
SELECT dt, city, current_status, COUNT(*) AS orders,
       CAST(round(SUM(CAST(CAST(order_value AS VARCHAR) AS DECIMAL(24,8))), 2) AS DOUBLE)
           AS total_value,
       CAST(SUM(delayed) AS BIGINT) AS delayed_orders
FROM ({ENRICH_ORDERS_SQL}) GROUP BY dt, city, current_status
"""


DELIVERY_STATUS_BY_CITY_SQL = delivery_status_by_city_sql()


def window_ends(size_ms: int, slide_ms: int) -> str:
    """One row per hopping window containing ``event_time``; the window ends at
    ``(event_time // slide + i) * slide``."""
    return f"CROSS JOIN range(1, {size_ms // slide_ms + 1}) AS hop(i)"


def compact_label(ms: str) -> str:
    return f"strftime(epoch_ms({ms}), '%Y%m%d%H%M%S')"


def trending_products_sql(source: str = "shop_events") -> str:
    return f"""
WITH w AS (
  SELECT (event_time // 30000 + i) * 30000 AS wend, product_id, category, event_type
  FROM {source} {window_ends(120000, 30000)}
  WHERE event_time IS NOT NULL AND product_id IS NOT NULL),
g AS (
  SELECT wend, product_id, category,
         COUNT(*) FILTER (WHERE event_type = 'view') AS views,
         COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds
  FROM w GROUP BY wend, product_id, category),
r AS (
  SELECT *, row_number() OVER (PARTITION BY wend ORDER BY views DESC, product_id ASC NULLS FIRST,
                                                         category ASC NULLS FIRST) AS ranking
  FROM g)
SELECT {compact_label('wend')} || '#' || CAST(ranking AS VARCHAR) AS rowkey,
       epoch_ms(wend - 120000) AS window_start, epoch_ms(wend) AS window_end,
       CAST(ranking AS INTEGER) AS ranking, product_id, category, views, cart_adds
FROM r WHERE ranking <= 5
"""


TRENDING_PRODUCTS_SQL = trending_products_sql()

def alert_totals_sql(source: str = "shop_events") -> str:
    return f"""
SELECT (event_time // 30000 + i) * 30000 AS wend, user_id,
       COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       SUM(CASE WHEN event_type = 'add_to_cart' THEN {EXACT_PRICE} * quantity END) AS value,
       MAX(city) AS city
FROM {source} {window_ends(180000, 30000)}
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
"""


ALERT_TOTALS_SQL = alert_totals_sql()

def abandoned_cart_alerts_sql(source: str = "shop_events") -> str:
    return f"""
SELECT user_id || '#' || {compact_label('wend')} AS rowkey, user_id, city,
       epoch_ms(wend - 180000) AS window_start, epoch_ms(wend) AS window_end,
       cart_adds, CAST(round(value, 2) AS DOUBLE) AS cart_value
FROM ({alert_totals_sql(source)})
WHERE cart_adds > 0 AND purchases = 0 AND value >= 200
"""


ABANDONED_CART_ALERTS_SQL = abandoned_cart_alerts_sql()

TOP_N_PER_WINDOW_SQL = """
WITH g AS (
  SELECT event_time // 3600000 * 3600000 AS wstart, product_id,
         COUNT(*) FILTER (WHERE event_type = 'view') AS views
  FROM shop_events WHERE event_time IS NOT NULL AND product_id IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY wstart ORDER BY views DESC, product_id) AS ranking
      FROM g)
SELECT epoch_ms(wstart) AS window_start, epoch_ms(wstart + 3600000) AS window_end,
       CAST(ranking AS INTEGER) AS ranking, product_id, views
FROM r WHERE ranking <= 5
"""

DATA_QUALITY_BY_DAY_SQL = """
SELECT dt, CAST(SUM(n) AS BIGINT) AS rows, CAST(SUM(missing) AS BIGINT) AS missing_required,
       CAST(SUM(greatest(complete - 1, 0)) AS BIGINT) AS duplicate_copies,
       CAST(SUM(unknown) AS BIGINT) AS unknown_type,
       CAST(SUM(negative) AS BIGINT) AS negative_price, CAST(SUM(no_user) AS BIGINT) AS no_user
FROM (
  SELECT dt, event_id, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE event_id IS NULL OR event_type IS NULL OR event_time IS NULL)
             AS missing,
         COUNT(*) FILTER (WHERE event_id IS NOT NULL AND event_type IS NOT NULL
                          AND event_time IS NOT NULL) AS complete,
         COUNT(*) FILTER (WHERE event_type NOT IN ('view', 'add_to_cart', 'remove_from_cart',
                                                   'purchase', 'delivery_update')) AS unknown,
         COUNT(*) FILTER (WHERE price < 0) AS negative,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS no_user
  FROM shop_events GROUP BY dt, event_id)
GROUP BY dt
"""

ARRIVAL_LATENESS_BY_DAY_SQL = """
SELECT dt, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE late_ms > 30000) AS late_over_30s,
       COUNT(*) FILTER (WHERE late_ms > 3600000) AS late_over_1h,
       COUNT(*) FILTER (WHERE CAST(CAST(epoch_ms(event_time) AS DATE) AS VARCHAR) < dt)
           AS from_earlier_day,
       CAST(MAX(floor(late_ms / 1000)) AS BIGINT) AS max_lateness_s
FROM (SELECT dt, event_time, epoch_us(arrival_time) // 1000 - event_time AS late_ms
      FROM shop_events WHERE event_time IS NOT NULL)
GROUP BY dt
"""


def _hours(total: str, count: str) -> str:
    """Exact half-up hours with two decimals from a millisecond sum (may be negative)."""
    den = f"({count}) * 3600000"
    return (f"CASE WHEN ({count}) = 0 OR ({total}) IS NULL THEN NULL ELSE "
            f"(CASE WHEN ({total}) < 0 THEN -1 ELSE 1 END) * "
            f"CAST((2 * abs({total}) * 100 + {den}) // (2 * {den}) AS DOUBLE) / 100 END")


DELIVERY_LEAD_TIMES_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
o AS (SELECT order_id, MIN(event_time) AS bought FROM clean
      WHERE {VALID_PURCHASE} AND order_id IS NOT NULL GROUP BY order_id),
u AS (SELECT order_id,
             MIN(CASE WHEN delivery_status = 'enviado' THEN event_time END) AS shipped,
             MIN(CASE WHEN delivery_status = 'entregue' THEN event_time END) AS delivered,
             BOOL_OR(delivery_status = 'atrasado') AS delayed
      FROM clean WHERE event_type = 'delivery_update' AND order_id IS NOT NULL GROUP BY order_id),
m AS (SELECT CAST(CAST(epoch_ms(o.bought) AS DATE) AS VARCHAR) AS purchase_day,
             u.shipped - o.bought AS ship, u.delivered - o.bought AS deliver,
             COALESCE(u.delayed, false) AS delayed
      FROM o LEFT JOIN u ON o.order_id = u.order_id),
g AS (SELECT purchase_day, COUNT(*) AS orders, COUNT(ship) AS shipped, COUNT(deliver) AS delivered,
             COUNT(*) FILTER (WHERE delayed) AS delayed,
             SUM(ship) AS ship_sum, MAX(ship) AS ship_max,
             SUM(deliver) AS deliver_sum, MAX(deliver) AS deliver_max
      FROM m GROUP BY purchase_day)
SELECT purchase_day, orders, shipped, delivered, delayed,
       {_hours('ship_sum', 'shipped')} AS avg_hours_to_ship,
       {_hours('ship_max', '1')} AS max_hours_to_ship,
       {_hours('deliver_sum', 'delivered')} AS avg_hours_to_deliver,
       {_hours('deliver_max', '1')} AS max_hours_to_deliver
FROM g
"""

HOURLY_CITY_FUNNEL_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
g AS (
  SELECT dt, city, hour,
         COUNT(*) FILTER (WHERE event_type = 'view') AS views,
         COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
         COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM clean GROUP BY dt, city, hour)
SELECT dt, city, hour, views, cart_adds, purchases,
       {half_up('cart_adds', 'views', 4)} AS view_to_cart_rate,
       {half_up('purchases', 'cart_adds', 4)} AS cart_to_purchase_rate
FROM g
"""

WAREHOUSE_SCORECARD_SQL = f"""
WITH days AS (SELECT dt, COUNT(*) AS events FROM ({CLEAN_EVENTS_SQL}) GROUP BY dt)
SELECT dt, events,
  coalesce((SELECT CAST(sum(CAST(revenue AS DECIMAL(24,2))) AS DOUBLE) FROM ({REVENUE_BY_CATEGORY_SQL}) r WHERE r.dt = days.dt), 0) AS revenue,
  coalesce((SELECT sum(views) FROM ({CONVERSION_FUNNEL_SQL}) f WHERE f.dt = days.dt), 0)::BIGINT AS views,
  coalesce((SELECT sum(users_abandoned) FROM ({CART_ABANDONMENT_BY_CITY_SQL}) a WHERE a.dt = days.dt), 0)::BIGINT AS users_abandoned,
  coalesce((SELECT sum(orders) FROM ({DELIVERY_STATUS_BY_CITY_SQL}) d WHERE d.dt = days.dt), 0)::BIGINT AS orders,
  coalesce((SELECT sum(delayed_orders) FROM ({DELIVERY_STATUS_BY_CITY_SQL}) d WHERE d.dt = days.dt), 0)::BIGINT AS delayed_orders
FROM days
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (SELECT DISTINCT order_id, product_id FROM ({CLEAN_EVENTS_SQL})
               WHERE event_type = 'purchase' AND price IS NOT NULL AND quantity IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL),
counts AS (SELECT product_id, COUNT(*) AS orders FROM items GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       any_value(ca.orders) AS orders_a, any_value(cb.orders) AS orders_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM items)
         / (any_value(ca.orders)::DOUBLE * any_value(cb.orders)) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts ca ON ca.product_id = a.product_id JOIN counts cb ON cb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""

CART_RECOVERY_SQL = f"""
WITH followed AS (
  SELECT a.*, (SELECT min(event_time) FROM shop_events p
               WHERE p.event_type = 'purchase' AND p.user_id = a.user_id
                 AND p.event_time >= epoch_ms(a.window_end)) AS bought
  FROM ({ABANDONED_CART_ALERTS_SQL}) a)
SELECT user_id, min(window_end) AS first_alert, max(window_end) AS last_alert, COUNT(*) AS alerts,
       max(cart_value) AS cart_value, epoch_ms(bought) AS bought_at
FROM followed GROUP BY user_id, bought
"""

SETTLED_EVENTS_SQL = f"""
SELECT * EXCLUDE (copy) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_time, dt) AS copy FROM ({CLEAN_EVENTS_SQL}))
WHERE copy = 1
"""

EVENT_DAY = "CAST(CAST(epoch_ms(event_time) AS DATE) AS VARCHAR)"

SETTLED_REVENUE_SQL = f"""
WITH settled AS (
  SELECT {EVENT_DAY} AS day, SUM({CENTS_PRICE} * quantity) AS revenue, SUM(quantity) AS items, COUNT(DISTINCT order_id) AS orders
  FROM ({SETTLED_EVENTS_SQL}) WHERE {VALID_PURCHASE} GROUP BY day),
reported AS (SELECT dt AS day, SUM(CAST(revenue AS DECIMAL(24,2))) AS revenue FROM ({REVENUE_BY_CATEGORY_SQL}) GROUP BY dt)
SELECT day, CAST(COALESCE(s.revenue, 0) AS DOUBLE) AS revenue, CAST(COALESCE(items, 0) AS BIGINT) AS items_sold,
       COALESCE(orders, 0) AS orders, CAST(COALESCE(r.revenue, 0) AS DOUBLE) AS reported_revenue
FROM settled s FULL JOIN reported r USING (day)
"""

OPEN_CARTS_SQL = f"""
WITH settled AS ({SETTLED_EVENTS_SQL}),
counted AS (
  SELECT * FROM settled e
  WHERE event_type IN ('add_to_cart', 'remove_from_cart') AND user_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM settled p WHERE p.user_id = e.user_id AND p.event_type = 'purchase' AND p.event_time >= e.event_time)),
priced AS (
  SELECT user_id, product_id, {CENTS_PRICE} AS price,
         row_number() OVER (PARTITION BY user_id, product_id ORDER BY event_time DESC, event_id DESC) AS latest
  FROM counted WHERE event_type = 'add_to_cart' AND price IS NOT NULL),
netted AS (
  SELECT user_id, product_id, CAST(SUM(CASE event_type WHEN 'add_to_cart' THEN quantity ELSE -quantity END) AS BIGINT) AS quantity,
         MAX(event_time) FILTER (WHERE event_type = 'add_to_cart') AS last_added
  FROM counted GROUP BY user_id, product_id)
SELECT n.user_id, n.product_id, quantity, epoch_ms(last_added) AS last_added, CAST(price AS DOUBLE) AS unit_price,
       CAST(quantity * price AS DOUBLE) AS value
FROM netted n LEFT JOIN priced p ON p.user_id = n.user_id AND p.product_id = n.product_id AND latest = 1
WHERE quantity > 0
"""

SHOPPER_RETENTION_SQL = f"""
WITH visits AS (
  SELECT user_id, CAST(epoch_ms(event_time) AS DATE) AS day, bool_or(event_type = 'purchase') AS bought
  FROM ({SETTLED_EVENTS_SQL})
  WHERE user_id IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase') GROUP BY user_id, day),
firsts AS (SELECT user_id, MIN(day) AS first_day FROM visits GROUP BY user_id),
sizes AS (SELECT first_day, COUNT(*) AS everyone FROM firsts GROUP BY first_day),
counted AS (SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, COUNT(*) AS shoppers, COUNT(*) FILTER (WHERE bought) AS buyers
            FROM visits JOIN firsts USING (user_id) GROUP BY ALL)
SELECT CAST(first_day AS VARCHAR) AS first_day, days_later, shoppers, buyers, {half_up('shoppers', 'everyone', 4)} AS retention
FROM counted JOIN sizes USING (first_day)
"""
