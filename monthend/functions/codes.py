"""Normalisation of categorical codes and the business rules built on them.

Codes arrive as loaded: upper and lower case, trailing spaces.  Everywhere
in the library a code is compared and emitted as ``upper(rtrim(x))``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Management types of the channel lookup that the management rule tests.
NATIONAL = "GESTAO NACIONAL"
REGIONAL = "GESTAO REGIONAL"
# Final channels of national management that count as telesales, and as web.
TELESALES_CHANNELS = ("TLV RECEPTIVO", "TLV ATIVO", "TLV PP")
WEB_CHANNELS = ("WEB",)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """A code compared ignoring case and trailing spaces: upper-case, right-trimmed."""
    return F.upper(F.rtrim(_col(c)))


def city_name(c: str | Column) -> Column:
    """City with trailing spaces removed, case kept."""
    return F.rtrim(_col(c))


def city_key(c: str | Column) -> Column:
    """City with trailing spaces removed and upper-cased (for distinct counts)."""
    return F.upper(F.rtrim(_col(c)))


def management_rule(
    management_type: str | Column,
    final_channel: str | Column,
    region_code: str | Column,
) -> Column:
    """Management unit of a sale; the first matching rule wins.

    National management on a telesales channel is ``TLV``, national on web is
    ``WEB``, regional management takes the branch's region code, anything else
    keeps the management type itself (NULL when the channel was unmatched).
    Inputs are expected to be normalised codes already.
    """
    mt = _col(management_type)
    fc = _col(final_channel)
    return (
        F.when((mt == NATIONAL) & fc.isin(*TELESALES_CHANNELS), F.lit("TLV"))
        .when((mt == NATIONAL) & fc.isin(*WEB_CHANNELS), F.lit("WEB"))
        .when(mt == REGIONAL, _col(region_code))
        .otherwise(mt)
    )


def week_bucket(day: str | Column) -> Column:
    """Week-of-month bucket: days 1-7 S1, 8-14 S2, 15-21 S3, 22-28 S4, else S5.

    A NULL day falls into S5, as in the original report.
    """
    dom = F.dayofmonth(_col(day))
    return (
        F.when(dom <= 7, F.lit("S1"))
        .when(dom <= 14, F.lit("S2"))
        .when(dom <= 21, F.lit("S3"))
        .when(dom <= 28, F.lit("S4"))
        .otherwise(F.lit("S5"))
    )
