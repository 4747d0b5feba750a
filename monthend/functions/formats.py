"""Number formatting for reports and dashboards, and small arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SI prefixes from 1e-24 to 1e24, one per power of 1000.
SI_PREFIXES = ["y", "z", "a", "f", "p", "n", "µ", "m", "", "k", "M", "G", "T", "P", "E", "Z", "Y"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_quantity(c: str | Column) -> Column:
    """A quantity as double."""
    return _col(c).cast("double")


def relative_change(a: str | Column, b: str | Column) -> Column:
    """``a / b - 1``; NULL when ``b`` is 0 or NULL instead of a division error."""
    return F.try_divide(_col(a), _col(b)) - F.lit(1.0)


def format_thousands(c: str | Column) -> Column:
    """Whole number, ties to even, '.' every three digits, '-' when negative.

    1.5 and 2.5 give ``2``; 1234566.5 gives ``1.234.566``; -0.4 gives ``0``.
    """
    r = F.bround(_col(c), 0)
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)
    return F.translate(F.format_number(r, 0), ",", ".")


def format_si(c: str | Column) -> Column:
    """Two significant digits with an SI suffix (12345 -> ``12k``, 1000 -> ``1.0k``).

    The mantissa lies in [1, 1000) and always shows exactly two significant
    digits (``5.0``, ``50``, ``120``); 0 gives ``0.0``; negatives get '-'.
    Halves round up, as the charting library does.
    """
    x = _col(c)
    ax = F.abs(x)
    e0 = F.floor(F.log10(ax)).cast("int")
    # Scale to a two-digit integer part without losing exact halves:
    # divide by an exact power of ten for large values, multiply for small.
    scaled = F.when(
        e0 >= 1, ax / F.pow(F.lit(10.0), e0 - 1)
    ).otherwise(ax * F.pow(F.lit(10.0), 1 - e0))
    m = F.round(scaled, 0)
    carry = m >= 100
    digits_val = F.when(carry, F.lit(10.0)).otherwise(m).cast("int")
    e = F.when(carry, e0 + 1).otherwise(e0)
    pexp = F.greatest(F.lit(-8), F.least(F.lit(8), F.floor(e / 3).cast("int")))
    i = e - pexp * 3 + 1
    digits = digits_val.cast("string")
    body = (
        F.when(i == 1, F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 1)))
        .when(i == 2, digits)
        .otherwise(F.concat(digits, F.lit("0")))
    )
    prefix = F.element_at(F.array(*[F.lit(p) for p in SI_PREFIXES]), pexp + 9)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        x == 0, F.lit("0.0")
    ).otherwise(F.concat(sign, body, prefix))
