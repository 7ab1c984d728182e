"""DuckDB SQL stating what the scalar-function jobs return."""

from vitrine.plans.equivalent_sql import ABANDONED_CART_ALERTS_SQL, TITLE_CASE_CITY

NORMALIZE_CITY_SQL = f"SELECT city, {TITLE_CASE_CITY} AS city_clean FROM (SELECT DISTINCT city FROM shop_events)"

NORMALIZE_CATEGORY_SQL = """
SELECT category, lower(trim(category)) AS category_clean
FROM (SELECT DISTINCT category FROM shop_events)
"""

_EVENT_TIMES = "(SELECT DISTINCT event_time FROM shop_events WHERE event_time IS NOT NULL)"

EVENT_HOUR_SQL = f"""
SELECT event_time, CAST(((event_time % 86400000) + 86400000) % 86400000 // 3600000 AS INTEGER) AS hour
FROM {_EVENT_TIMES}
"""

EVENT_TIMESTAMP_SQL = f"SELECT event_time, epoch_ms(event_time) AS ts FROM {_EVENT_TIMES}"

FORMAT_WINDOW_END_SQL = f"""
SELECT event_time, epoch_ms(e) AS window_end, strftime(epoch_ms(e), '%Y%m%d%H%M%S') AS label
FROM (SELECT event_time, event_time - (event_time % 30000) + 30000 AS e FROM {_EVENT_TIMES})
"""

COMPOSE_ROW_KEY_SQL = """
SELECT event_id, user_id || '#' || strftime(epoch_ms(event_time), '%Y%m%d%H%M%S') AS rowkey
FROM shop_events WHERE event_time IS NOT NULL
"""

_MILLIS_TEXT = "strftime({c}, '%Y-%m-%d %H:%M:%S.%g')"

STRINGIFY_VALUES_SQL = f"""
SELECT user_id, {_MILLIS_TEXT.format(c='window_start')} AS window_start,
       {_MILLIS_TEXT.format(c='window_end')} AS window_end,
       CAST(cart_adds AS VARCHAR) AS cart_adds,
       CAST(CAST(cart_value AS DECIMAL(20,2)) AS VARCHAR) AS cart_value
FROM ({ABANDONED_CART_ALERTS_SQL})
"""

PACK_STRUCT_SQL = f"""
SELECT rowkey, struct_pack(user_id := user_id, city := city,
                           window_start := {_MILLIS_TEXT.format(c='window_start')},
                           window_end := {_MILLIS_TEXT.format(c='window_end')},
                           cart_adds := CAST(cart_adds AS VARCHAR),
                           cart_value := CAST(CAST(cart_value AS DECIMAL(20,2)) AS VARCHAR)) AS info
FROM ({ABANDONED_CART_ALERTS_SQL})
"""
