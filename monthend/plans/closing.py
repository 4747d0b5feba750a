"""Closing projections: what a month's sales will come to, by series, by branch and by run date.

The daily history of every series is built from the sales records.  Each series'
sales to date and the forecast of its remaining days make its closing number; the
base month's net-to-gross ratios turn forecast sales into net sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthend.functions import week_bucket
from monthend.functions.dates import month_end_of, reference_day_of
from monthend.operators import aggregates as agg
from monthend.operators import holt_winters as hw
from monthend.operators import series as S
from monthend.plans import forecasting as FC
from monthend.plans.projections import month_days
from monthend.plans.sales import BASE_MONTH
from monthend.plans.sqlparts import SALES_DETAILS as _DET
from monthend.plans.sqlparts import code as _c
from monthend.plans.sqlparts import day as _day
from monthend.plans.sqlparts import enriched as _enriched
from monthend.session import run_dir
from monthend.sources import read_sales_records, read_table, refresh_table

#: A projected series; its sales (VL) and net sales (VLL) belong together.
CELL = ["product", "unit", "management"]
FIT = ["alpha", "beta", "gamma", "l0", "b0", "s0"]


def sales_of(spark: SparkSession, folder: str) -> DataFrame:
    """VL and VLL sales with day, codes, branch and management, of any booking month."""
    lookups = read_table(spark, folder, "channel_map"), read_table(spark, folder, "region_map")
    return agg.sale_rows(read_sales_records(spark, folder), *lookups)


def between(sales: DataFrame, start: dt.date | str, end: dt.date) -> DataFrame:
    """Sales of the days from ``start`` to ``end``; those without a valid day drop."""
    return sales.filter((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end)))


def daily_history(sales: DataFrame, start: dt.date | str, end: dt.date) -> DataFrame:
    """Quantity per day and series; a day booked in two months is one row."""
    return between(sales, start, end).groupBy("date", *FC.KEYS).agg(F.sum("qty").alias("qty"))


def series_history_build(
    spark: SparkSession, folder: str, start: str = FC.HISTORY_START, as_of: str = FC.AS_OF, out: str | None = None
) -> DataFrame:
    """Prepare the history that forecasts are trained on, and replace the history table with it."""
    rows = daily_history(sales_of(spark, folder), start, reference_day_of(as_of))
    return refresh_table(rows, f"{out or run_dir(spark, 'series_history_build')}/series_history")


def projected(rows: DataFrame) -> DataFrame:
    """Rows of the series that are projected."""
    return FC.restrict(rows, FC.series_grid(rows.sparkSession, {k: FC.GRID[k] for k in CELL}))


def total_from(start: dt.date, indicator: str) -> Column:
    """Sum of one indicator since a day, 0 if there is none."""
    return agg.sum_if0((F.col("indicator") == indicator) & (F.col("date") >= F.lit(start)))


def forecast_total(forecasts: Column, days_left: Column) -> Column:
    """Sum of the forecasts to month end: 0 when no day is left, NULL where a day has none."""
    return F.when(days_left == 0, F.lit(0.0)).otherwise(S.array_sum(forecasts))


def closing_fits(spark: SparkSession, folder: str, as_of: str, base_month: str) -> DataFrame:
    """Each projected series with sales, net sales and their forecasts for the rest of the month.

    A day's forecast is multiplied by its week's ratio inside the series' array.
    """
    r = reference_day_of(as_of)
    start, left = r.replace(day=1), F.lit(FC.month_end_horizon(as_of))
    history = projected(daily_history(sales_of(spark, folder), FC.HISTORY_START, r))
    totals = {"vl_actual": total_from(start, "VL"), "vll_actual": total_from(start, "VLL")}
    series = S.series_arrays(history, CELL, r, where=F.col("indicator") == "VL", totals=totals).filter("first is not null")
    fits = hw.fit_estimated(series, [*CELL, *totals], horizon=left)

    lookups = read_table(spark, folder, "channel_map"), read_table(spark, folder, "region_map")
    deflator = agg.deflator(read_sales_records(spark, folder), *lookups, [base_month]).filter(F.col("pct").isNotNull())
    ratios = deflator.groupBy(*CELL).agg(F.map_from_entries(F.collect_list(F.struct("week", F.col("pct") + 1))).alias("_ratios"))

    def net(forecast: Column, k: Column) -> Column:
        return forecast * F.try_element_at("_ratios", week_bucket(F.date_add(F.lit(r), k + 1)))

    forecasts = F.col("_state.forecast")
    return fits.join(ratios, CELL, "left").select(
        F.lit(r.strftime("%Y%m")).alias("month"), *CELL, "status", *totals, *FIT,
        forecast_total(forecasts, left).alias("vl_forecast"),
        forecast_total(F.transform(forecasts, net), left).alias("vll_forecast"),
    )


def month_closing_projection(
    spark: SparkSession, folder: str, as_of: str = FC.AS_OF, base_month: str = BASE_MONTH
) -> DataFrame:
    """From sales records to the month's closing numbers of every projected series.

    Closing sales are those of the month up to the day before ``as_of`` plus the
    forecasts of its remaining days.  A series too short for a fit has no forecast.
    """
    fits = closing_fits(spark, folder, as_of, base_month)
    return fits.select(
        "month", *CELL, "status",
        "vl_actual", "vl_forecast", (F.col("vl_actual") + F.col("vl_forecast")).alias("vl_closing"),
        "vll_actual", "vll_forecast", (F.col("vll_actual") + F.col("vll_forecast")).alias("vll_closing"), *FIT,
    )


# ---------------------------------------------------------------- by branch


def branch_closing_projection(
    spark: SparkSession, folder: str, as_of: str = FC.AS_OF, base_month: str = BASE_MONTH
) -> DataFrame:
    """The month's closing projection spread over the branches.

    A series' forecast goes to its branches in proportion to their sales since the
    history's start; without any, it goes to the branch that isn't known (NULL).  So the
    branches of a product and unit add up to its closing projection.
    """
    r = reference_day_of(as_of)
    sales = projected(between(sales_of(spark, folder), FC.HISTORY_START, r))
    start = r.replace(day=1)
    branches = sales.groupBy(*CELL, "branch").agg(
        agg.sum_if0(F.col("indicator") == "VL").alias("weight"), F.max(F.col("indicator") == "VL").alias("_sold"),
        total_from(start, "VL").alias("vl_actual"), total_from(start, "VLL").alias("vll_actual"),
    )
    series = Window.partitionBy(*CELL)
    branches = branches.withColumn("total", F.sum("weight").over(series)).withColumn("_sold", F.max("_sold").over(series)).filter("_sold")
    forecasts = closing_fits(spark, folder, as_of, base_month).select(*CELL, "vl_forecast", "vll_forecast")
    share = F.when(F.col("total") != 0, F.col("weight") / F.col("total")).otherwise(F.lit(0.0))
    spread = branches.join(forecasts, CELL).select(
        "product", "unit", "branch", "vl_actual", "vll_actual",
        *[(share * F.coalesce(c, F.lit(0.0))).alias(c) for c in ("vl_forecast", "vll_forecast")],
    )
    # What no branch has a share of.
    unsold = branches.filter("total = 0").select(*CELL).distinct()
    rest = forecasts.join(unsold, CELL, "left_semi").select(
        "product", "unit", F.lit(None).cast("string").alias("branch"), F.lit(0.0).alias("vl_actual"), F.lit(0.0).alias("vll_actual"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("vl_forecast", "vll_forecast")],
    )
    sums = spread.unionByName(rest).groupBy("product", "unit", "branch").agg(
        *[F.sum(f"{i}_{kind}").alias(f"{i}_{kind}") for i in ("vl", "vll") for kind in ("actual", "forecast")]
    )
    rows = F.array(*[
        F.struct(F.lit(i.upper()).alias("indicator"), F.col(f"{i}_actual").alias("qty_actual"), F.col(f"{i}_forecast").alias("qty_forecast"))
        for i in ("vl", "vll")
    ])
    return sums.select("product", "unit", "branch", F.inline(rows)).select(
        F.lit(r.strftime("%Y%m")).alias("month"), "indicator", "product", "unit", "branch", "qty_actual", "qty_forecast",
        (F.col("qty_actual") + F.col("qty_forecast")).alias("qty"),
    )


# ---------------------------------------------------------------- by run date


def replayed_runs(spark: SparkSession, folder: str, month: str) -> DataFrame:
    """The closing projection of every run date of a past month, each with the records loaded by then.

    A record counts from the first run that follows its sale day and sees it loaded.
    Sales are summed by series, day and that run in one scan; only these sums are
    repeated for the later runs.  All records, however late, make a last run of their own,
    which gives ``vl_final`` and isn't fitted.
    """
    days = month_days(month)
    end = days[-1]
    runs = [d + dt.timedelta(days=1) for d in days]
    whole = runs[-1] + dt.timedelta(days=1)
    sales = projected(between(sales_of(spark, folder).filter("indicator = 'VL'"), FC.HISTORY_START, end))
    seen = F.greatest(F.to_date("loaded_at"), F.date_add("date", 1), F.lit(runs[0]))
    sums = sales.groupBy(*CELL, "indicator", "date", seen.alias("seen")).agg(F.sum("qty").alias("qty"))
    counts_in = F.when(F.col("seen") <= F.lit(runs[-1]), F.sequence("seen", F.lit(runs[-1]))).otherwise(F.array().cast("array<date>"))
    points = (
        sums.select("*", F.explode(F.concat(counts_in, F.array(F.lit(whole)))).alias("as_of"))
        .groupBy(*CELL, "as_of", "indicator", "date").agg(F.sum("qty").alias("qty"))
    )
    keys = [*CELL, "as_of"]
    series = S.series_arrays(points, keys, F.date_sub("as_of", 1), totals={"vl_actual": total_from(days[0], "VL")})
    final = F.max(F.when(F.col("as_of") == F.lit(whole), F.col("vl_actual"))).over(Window.partitionBy(*CELL))
    series = series.withColumn("vl_final", final).filter(F.col("as_of") != F.lit(whole))
    series = series.withColumn("days_left", F.datediff(F.lit(end), "as_of") + 1).withColumn("newest", F.element_at("ys", -1))
    fits = hw.fit_estimated(series, [*keys, "days_left", "vl_actual", "vl_final", "newest"], horizon=F.col("days_left"))
    forecast = forecast_total(F.col("_state.forecast"), F.col("days_left"))
    return fits.select(
        *keys, "days_left", "status", "vl_actual", forecast.alias("vl_forecast"), (F.col("vl_actual") + forecast).alias("vl_closing"),
        "vl_final", "newest", F.col("_state.forecast").alias("forecasts"), *FIT,
    )


def closing_projection_track_record(spark: SparkSession, folder: str, month: str = BASE_MONTH) -> DataFrame:
    """How far each daily run's closing projection was from what the month came to."""
    return replayed_runs(spark, folder, month).select(
        "as_of", *CELL, "days_left", "status", "vl_actual", "vl_forecast", "vl_closing", "vl_final",
        (F.col("vl_closing") - F.col("vl_final")).alias("diff"), *FIT,
    )


def closing_projection_changes(spark: SparkSession, folder: str, month: str = BASE_MONTH) -> DataFrame:
    """Why the closing projection moved from one daily run to the next.

    The change is what late records restated, plus how far the newest day was from its
    forecast, plus the change in the forecasts of the days that are left.
    """
    by_run = Window.partitionBy(*CELL).orderBy("as_of")
    before = F.lag(F.struct("as_of", "vl_actual", "vl_closing", "forecasts")).over(by_run)
    runs = replayed_runs(spark, folder, month).withColumn("before", before)
    runs = runs.withColumn("before", F.when(F.col("before.as_of") == F.date_sub("as_of", 1), F.col("before")))
    runs = runs.withColumn("change", F.col("vl_closing") - F.col("before.vl_closing"))
    expected = F.get("before.forecasts", F.lit(0))
    parts = {
        "restated": F.col("vl_actual") - F.col("newest") - F.col("before.vl_actual"),
        "newest_day": F.col("newest") - expected,
        "outlook": F.col("vl_forecast") - S.array_sum(F.slice("before.forecasts", F.lit(2), F.size("before.forecasts"))),
    }
    return runs.select(
        "as_of", *CELL, "status", "vl_closing", "change",
        *[F.when(F.col("change").isNotNull(), part).alias(name) for name, part in parts.items()], *FIT,
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

SERIES_HISTORY_BUILD_SQL = f"""
SELECT date, indicator, product, unit, management, sum(qty) AS qty FROM (
  SELECT {_day('date_text')} AS date, {_c('indicator')} AS indicator, {_c('product')} AS product, {_c('unit')} AS unit, management, qty
  FROM {_enriched(f"(SELECT * FROM sales_records WHERE {_c('indicator')} IN ('VL', 'VLL') AND {_c('detail')} IN {_DET})")}
) WHERE date BETWEEN DATE '{FC.HISTORY_START}' AND DATE '{reference_day_of(FC.AS_OF)}'
GROUP BY ALL
"""
