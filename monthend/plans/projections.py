"""Queries over the upstream projections: branch summary and the two pivots."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.functions import code
from monthend.operators import aggregates as agg
from monthend.operators.pivots import pivot_totals
from monthend.plans.sqlparts import code as _c
from monthend.sources import read_table

# Month of the projection reports when none is given.
REPORT_MONTH = "202310"


def month_days(month: str) -> list[dt.date]:
    y, m = int(month[:4]), int(month[4:])
    return [dt.date(y, m, d) for d in range(1, calendar.monthrange(y, m)[1] + 1)]


def branch_summary(spark: SparkSession, folder: str, month: str = REPORT_MONTH) -> DataFrame:
    """One month's branch projections without base migrations and gross, summed."""
    return agg.branch_summary(read_table(spark, folder, "branch_projection"), month)


def exclude_base_and_gross(spark: SparkSession, folder: str) -> DataFrame:
    """Branch projection rows other than base migrations and gross, unchanged."""
    return agg.exclude_base_and_gross(read_table(spark, folder, "branch_projection"))


def branch_pivot_table(summary: DataFrame) -> DataFrame:
    """Branch x (indicator, product) pivot of a branch summary, long form with margins."""
    return pivot_totals(summary, ["branch"], ["indicator", "product"], "qty", "TOTAL")


def branch_pivot(spark: SparkSession, folder: str, month: str = REPORT_MONTH) -> DataFrame:
    """Branch by indicator-and-product pivot of one month's branch projections."""
    p = branch_pivot_table(branch_summary(spark, folder, month))
    return p.select("branch", "indicator", "product", "qty", "is_total_row", "is_total_col")


def daily_projection_rows(daily_projection: DataFrame, month: str) -> DataFrame:
    """The month's daily projection rows with normalised codes."""
    days = month_days(month)
    return daily_projection.filter(
        (F.col("date") >= F.lit(days[0])) & (F.col("date") <= F.lit(days[-1]))
    ).select(
        "date",
        code("indicator").alias("indicator"),
        code("product").alias("product"),
        code("unit").alias("unit"),
        code("management").alias("management"),
        "qty_final",
    )


def daily_pivot_table(rows: DataFrame, month: str) -> DataFrame:
    """(Indicator, product, management) x day pivot; the days come from the calendar."""
    return pivot_totals(
        rows, ["indicator", "product", "management"], ["date"], "qty_final", "TOTAL",
        column_labels=[(d,) for d in month_days(month)],
    )


def daily_pivot(spark: SparkSession, folder: str, month: str = REPORT_MONTH) -> DataFrame:
    """Series by date pivot of the daily projection for a month, long form with margins."""
    rows = daily_projection_rows(read_table(spark, folder, "daily_projection"), month)
    p = daily_pivot_table(rows, month)
    return p.select("indicator", "product", "management", "date", F.col("qty_final").alias("qty"),
                    "is_total_row", "is_total_col")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_BP_ROWS = f"""(
  SELECT {_c('product')} AS product, {_c('indicator')} AS indicator, {_c('unit')} AS unit,
         {_c('territory')} AS branch, updated_at, qty
  FROM branch_projection
  WHERE month = '{REPORT_MONTH}' AND {_c('detail')} <> 'MIG BASE' AND {_c('indicator')} <> 'GROSS'
)"""

BRANCH_SUMMARY_SQL = f"""
SELECT product, indicator, unit, branch, updated_at, sum(qty) AS qty FROM {_BP_ROWS} GROUP BY ALL
"""

EXCLUDE_BASE_AND_GROSS_SQL = f"""
SELECT month, product, indicator, detail, unit, territory, qty, updated_at FROM branch_projection
WHERE {_c('detail')} <> 'MIG BASE' AND {_c('indicator')} <> 'GROSS'
"""

BRANCH_PIVOT_SQL = f"""
WITH cells AS (
  SELECT branch, indicator, product, sum(qty) AS qty FROM {_BP_ROWS}
  WHERE branch IS NOT NULL AND indicator IS NOT NULL AND product IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT b.branch, p.indicator, p.product, coalesce(c.qty, 0) AS qty
  FROM (SELECT DISTINCT branch FROM cells) AS b
  CROSS JOIN (SELECT DISTINCT indicator, product FROM cells) AS p
  LEFT JOIN cells AS c ON c.branch = b.branch AND c.indicator = p.indicator AND c.product = p.product
)
SELECT branch, indicator, product, qty, false AS is_total_row, false AS is_total_col FROM grid
UNION ALL SELECT 'TOTAL', indicator, product, sum(qty), true, false FROM grid GROUP BY indicator, product
UNION ALL SELECT branch, 'TOTAL', 'TOTAL', sum(qty), false, true FROM grid GROUP BY branch
UNION ALL SELECT 'TOTAL', 'TOTAL', 'TOTAL', sum(qty), true, true FROM grid
"""

DAILY_PIVOT_SQL = f"""
WITH rows AS (
  SELECT date, {_c('indicator')} AS indicator, {_c('product')} AS product, {_c('management')} AS management, qty_final
  FROM daily_projection
  WHERE strftime(date, '%Y%m') = '{REPORT_MONTH}'
), cells AS (
  SELECT indicator, product, management, date, sum(qty_final) AS qty FROM rows
  WHERE indicator IS NOT NULL AND product IS NOT NULL AND management IS NOT NULL GROUP BY ALL
), days AS (
  SELECT CAST(d AS DATE) AS date FROM range(strptime('{REPORT_MONTH}', '%Y%m'),
         strptime('{REPORT_MONTH}', '%Y%m') + INTERVAL 1 MONTH, INTERVAL 1 DAY) AS t(d)
), grid AS (
  SELECT s.indicator, s.product, s.management, d.date, coalesce(c.qty, 0) AS qty
  FROM (SELECT DISTINCT indicator, product, management FROM cells) AS s CROSS JOIN days AS d
  LEFT JOIN cells AS c ON c.indicator = s.indicator AND c.product = s.product AND c.management = s.management AND c.date = d.date
)
SELECT indicator, product, management, date, qty, false AS is_total_row, false AS is_total_col FROM grid
UNION ALL SELECT 'TOTAL', 'TOTAL', 'TOTAL', date, sum(qty), true, false FROM grid GROUP BY date
UNION ALL SELECT indicator, product, management, NULL, sum(qty), false, true FROM grid GROUP BY indicator, product, management
UNION ALL SELECT 'TOTAL', 'TOTAL', 'TOTAL', NULL, sum(qty), true, true FROM grid
"""
