"""vitrine: retail clickstream analytics on Spark.

Online-shop events (product views, cart changes, purchases and delivery updates)
flow through two paths:

* a daily batch path that cleans each arrival day of landed JSON logs and
  publishes a cleaned table plus four reports (revenue by category, conversion
  funnel, cart abandonment by city, delivery status by city), replacing only the
  processed days on reruns;
* a continuous path that reads the event topic, tracks an event-time watermark
  and keeps two sliding-window results in keyed tables: trending products and
  abandoned-cart alerts.

Everything is expressed with DataFrame and Structured Streaming built-ins so that
Catalyst prunes columns and partitions, pushes filters into the scans and runs
the work in whole-stage generated code.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
