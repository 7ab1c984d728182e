"""Text normalisation of the dimension columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_city(c: Column | str) -> Column:
    """Trim spaces and title-case each space-separated word.

    ``trim`` removes U+0020 only, so tabs survive, and ``initcap`` splits words
    on spaces only: ``" são paulo "`` becomes ``"São Paulo"`` and ``"mogi-mirim"``
    becomes ``"Mogi-mirim"``. No Unicode normalisation is applied, so composed
    and decomposed accents stay distinct values.
    """
    return F.initcap(F.trim(_col(c)))


def normalize_category(c: Column | str) -> Column:
    """Trim spaces and lower-case; idempotent."""
    return F.lower(F.trim(_col(c)))
