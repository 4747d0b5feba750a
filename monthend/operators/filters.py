"""Scoping filters.  All are column predicates, so Catalyst pushes the plain
ones (month, dates) into the Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthend.functions import code

# Details counted as sales in the projections: new customers and acquisition migrations.
SALES_DETAILS = ("NOVOS CLIENTES", "MIG AQUISICAO")


def month_predicate(months: Sequence[str] | tuple[str, str] | str, column: str = "month", between: bool = False) -> Column:
    """Month equal to one value, in a list, or (``between``) in an inclusive text range."""
    c = F.col(column)
    if isinstance(months, str):
        return c == months
    if between:
        first, last = months
        return (c >= first) & (c <= last)
    return c.isin(*months)


def scope(
    fact: DataFrame,
    months: Sequence[str] | tuple[str, str] | str | None,
    details: Sequence[str] | None = SALES_DETAILS,
    indicators: Sequence[str] | None = ("VL",),
    between: bool = False,
) -> DataFrame:
    """Keep rows in the month scope whose detail and indicator are in the lists.

    Codes compare ignoring case and trailing spaces; a NULL in any tested
    column drops the row.  ``None`` leaves that dimension unfiltered.
    """
    out = fact
    if months is not None:
        out = out.filter(month_predicate(months, between=between))
    if details is not None:
        out = out.filter(code("detail").isin(*details))
    if indicators is not None:
        out = out.filter(code("indicator").isin(*indicators))
    return out


def exclude(df: DataFrame, values_by_col: dict[str, Sequence[str]]) -> DataFrame:
    """Drop rows whose code equals an excluded value; NULL codes drop too."""
    cond = F.lit(True)
    for c, values in values_by_col.items():
        cond = cond & ~code(c).isin(*values)
    return df.filter(cond)


def match_type(df: DataFrame, pattern: str, markets: Sequence[str], regex: bool = False) -> DataFrame:
    """Rows whose type contains ``pattern`` (case-sensitive) and market is listed exactly."""
    t = F.col("type")
    hit = t.rlike(pattern) if regex else t.contains(pattern)
    return df.filter(hit & F.col("market").isin(*markets))


def label_series(df: DataFrame, columns: dict[str, str] | None = None, **labels: str) -> DataFrame:
    """Select and rename columns (``columns`` maps old to new names) and tag
    every row with constant series labels (``labels``)."""
    out = df.select(*[F.col(old).alias(new) for old, new in columns.items()]) if columns else df
    for name, value in labels.items():
        out = out.withColumn(name, F.lit(value))
    return out
