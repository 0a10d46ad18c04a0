"""Numbers: exact money, lenient integers and the two rounding rules.

The warehouse build rounds half to even on the double value scaled by a power
of ten. Reports round half away from zero, once, on exact values: sums are
exact decimals and ratios are computed with integer arithmetic, so no
intermediate rounding can move a result across a half-way point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
# Decimal notation with optional sign, fraction and exponent; no type suffixes or hexadecimal.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def cents(c: Column) -> Column:
    """A two-decimal currency amount as an exact decimal."""
    return c.cast(MONEY)


def item_revenue(price: Column, freight: Column) -> Column:
    """price + freight as an exact decimal; NULL when either term is NULL."""
    return price.cast(MONEY) + freight.cast(MONEY)


def coerce_int(c: Column, default: int = 1) -> Column:
    """Read text as a number truncated toward zero; junk, NaN or NULL give ``default``."""
    number = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double").try_cast("bigint"))
    return F.coalesce(number, F.lit(default).cast("bigint"))


def round_half_even(c: Column, places: int) -> Column:
    """Round a double half to even after scaling by ``10**places``."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def _as_integer(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def half_up_ratio(
    num: Column, den: Column, places: int, num_scale: int = 0, den_scale: int = 0
) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` must hold at most ``num_scale`` decimals and ``den`` at most
    ``den_scale`` (counts and integers have scale 0, money sums scale 2).
    Both are turned into integers and the quotient is rounded with integer
    arithmetic, so no intermediate rounding happens. A zero or NULL
    denominator gives NULL. The result is ``decimal(38, places)``.
    """
    n = _as_integer(num * F.lit(10**num_scale))
    d = _as_integer(den * F.lit(10**den_scale))
    # value = n * 10**den_scale / (d * 10**num_scale)
    top = F.abs(n) * _big(2 * 10 ** (den_scale + places)) + F.abs(d) * _big(10**num_scale)
    bottom = F.abs(d) * _big(2 * 10**num_scale)
    whole = _as_integer((top - F.pmod(top, bottom)) / bottom)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (whole != 0), -whole).otherwise(whole)
    step = F.lit(Decimal(1).scaleb(-places)) if places else F.lit(Decimal(1))
    result = (signed * step).cast(f"decimal(38,{places})")
    return F.when((d != 0) & n.isNotNull(), result)


def _big(value: int) -> Column:
    return F.lit(value).cast("decimal(38,0)")


def to_decimal_places(c: Column, places: int) -> Column:
    """Round an exact decimal half away from zero and type it ``decimal(38, places)``."""
    return F.round(c, places).cast(f"decimal(38,{places})")
