"""DuckDB SQL stating what the keyed-table and warehouse jobs return."""

from vitrine.plans.equivalent_sql import REVENUE_BY_CATEGORY_SQL, TRENDING_PRODUCTS_SQL

# Latest put per row key: greatest batch id, then write time, then payload with
# null fields ordered first.
RESOLVED_ALERTS_SQL = """
SELECT rowkey, batch_id, info FROM (
  SELECT *, row_number() OVER (
      PARTITION BY rowkey
      ORDER BY batch_id DESC, written_at DESC,
               info.user_id DESC NULLS LAST, info.city DESC NULLS LAST,
               info.window_start DESC NULLS LAST, info.window_end DESC NULLS LAST,
               info.cart_adds DESC NULLS LAST, info.cart_value DESC NULLS LAST) AS r
  FROM alert_puts) WHERE r = 1
"""

UPSERT_BY_KEY_SQL = RESOLVED_ALERTS_SQL

LOOKUP_BY_KEY_PREFIX_SQL = f"SELECT * FROM ({RESOLVED_ALERTS_SQL}) WHERE starts_with(rowkey, 'U999000001#')"

SCAN_KEYS_FORWARD_SQL = f"SELECT * FROM ({RESOLVED_ALERTS_SQL}) ORDER BY rowkey LIMIT 3"

COUNT_KEYED_ROWS_SQL = "SELECT COUNT(DISTINCT rowkey) AS rows FROM alert_puts"

SCAN_KEYS_REVERSED_SQL = f"SELECT * FROM ({TRENDING_PRODUCTS_SQL}) ORDER BY rowkey DESC LIMIT 5"

QUERY_WAREHOUSE_SQL = f"""
SELECT dt, category, revenue, orders FROM ({REVENUE_BY_CATEGORY_SQL}) ORDER BY revenue DESC
"""

WAREHOUSE_CATALOG_SQL = """
SELECT 'ecommerce' AS database, table_name FROM (VALUES ('clean_events'), ('revenue_by_category'),
  ('conversion_funnel'), ('cart_abandonment_by_city'), ('delivery_status_by_city')) AS t(table_name)
"""
