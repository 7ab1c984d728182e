"""Money and ratio arithmetic.

Prices arrive as doubles. Casting a double to a decimal goes through its
shortest decimal text and rounds half up (away from zero), so ``1.005`` becomes
``1.01`` and ``-2.345`` becomes ``-2.35``. Sums are then exact decimal sums and
only the final value is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money rounded to cents.
CENTS = T.DecimalType(18, 2)
# A double's decimal text kept without rounding (up to eight decimals).
EXACT = T.DecimalType(24, 8)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: Column | str) -> Column:
    """Round a double amount half up to cents, as an exact decimal; null beyond its range."""
    return _col(c).try_cast(CENTS)


def exact_amount(c: Column | str) -> Column:
    """The double's decimal value as an exact decimal, unrounded; null beyond its range."""
    return _col(c).try_cast(EXACT)


def line_amount(price: Column | str, quantity: Column | str) -> Column:
    """Price rounded to cents times quantity, exact; null when either is null."""
    return to_cents(price) * _col(quantity).cast(T.DecimalType(10, 0))


def money_double(c: Column | str) -> Column:
    """An exact decimal rounded half up to cents, returned as a double."""
    return F.round(_col(c), 2).cast("double")


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round a double half away from zero, acting on its shortest decimal text."""
    return F.round(_col(c), scale)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that yields null, never an error or infinity, for a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def half_up_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Exact ``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs are integers (counts, or amounts in cents). The quotient is
    formed with integer arithmetic, ``(2|n|·10^s + d) div 2d``, so no binary
    rounding can move a value across a tie. Null when the divisor is 0 or null.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    factor = 10 ** scale
    scaled = F.abs(n) * (2 * factor) + d
    twice = d * 2
    quotient = ((scaled - F.pmod(scaled, twice)) / twice).cast("long")
    value = (F.signum(n).cast("long") * quotient) / F.lit(float(factor))
    return F.when((d != 0) & n.isNotNull(), value)
