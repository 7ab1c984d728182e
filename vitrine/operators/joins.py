"""Equi-joins between aggregates.

No side is broadcast by hint: both sides grow with users or orders, so the
choice is left to Catalyst's size estimates and to AQE, which switches to a
broadcast at run time only when a side's measured size is under the threshold
and splits skewed partitions otherwise. Both sides of each join are aggregated
on the join keys first, so the exchanges of the aggregates already satisfy the
join's distribution and no further shuffle is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.schema import NO_UPDATE_STATUS


def left_join_aggregates(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every left row once, with the right row of equal keys or nulls.

    Equality never matches a null key, so a left row with a null key gets nulls.
    """
    return left.join(right, list(keys), "left")


def anti_join_non_buyers(holders: DataFrame, buyers: DataFrame,
                         keys: Sequence[str] = ("dt", "user_id")) -> DataFrame:
    """Cart holders with no matching buyer; a null user never matches, so it stays."""
    return holders.join(buyers.select(*keys), list(keys), "left_anti")


def enrich_orders(orders: DataFrame, update_summary: DataFrame,
                  keys: Sequence[str] = ("dt", "order_id")) -> DataFrame:
    """Attach each order's latest status and ever-delayed flag.

    ``update_summary`` has one row per order key with ``current_status`` and
    ``delayed``. Orders without updates get the no-update label and 0; a stored
    null status stays null. The null pseudo-order never matches an update.
    """
    summary = update_summary.withColumn("_has_update", F.lit(True))
    return (orders.join(summary, list(keys), "left")
                  .withColumn("current_status",
                              F.when(F.col("_has_update").isNull(), F.lit(NO_UPDATE_STATUS))
                               .otherwise(F.col("current_status")))
                  .withColumn("delayed", F.coalesce(F.col("delayed"), F.lit(0)))
                  .drop("_has_update"))
