"""Projections: rename, constants, null defaults and conditional values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.schema import ADD_TO_CART, DELAYED_STATUS


def project_rename(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None,
                   constants: Mapping[str, Any] | None = None) -> DataFrame:
    """Select ``columns`` in order, rename some of them and append literal columns."""
    renames = renames or {}
    exprs = [F.col(c).alias(renames.get(c, c)) for c in columns]
    exprs += [F.lit(v).alias(name) for name, v in (constants or {}).items()]
    return df.select(*exprs)


def fill_nulls(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Replace nulls per column; non-null values, empty strings included, are kept."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in defaults.items()})


def delayed_flag(status: Column | str = "delivery_status") -> Column:
    """1 when the status is exactly the delayed label, else 0 (null gives 0)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == F.lit(DELAYED_STATUS), 1).otherwise(0)


def added_value(event_type: str = "event_type", price: str = "price",
                quantity: str = "quantity") -> Column:
    """Price times quantity of a cart addition, 0.0 for other types, null when price or
    quantity is null."""
    return F.when(F.col(event_type) == F.lit(ADD_TO_CART),
                  F.col(price) * F.col(quantity)).otherwise(F.lit(0.0))
