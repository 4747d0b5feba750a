"""Daily series as arrays: densify, decompose, head/tail, split and timelines.

A series is one group of key columns.  Rows are first summed per series and
day (a partial aggregate, so hot keys combine map-side), then each series is
collected into one dense array of daily values.  That array is bounded by the
number of calendar days in the span, not by the number of input rows, and
every later step (decomposition, fits, forecasts, backtests) is a
higher-order expression over it: no further shuffle, no Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthend.functions import parse_slash_day

SERIES_KEYS = ["indicator", "product", "unit", "management"]


def daily_points(
    df: DataFrame, keys: Sequence[str], date_col: str = "date", value_col: str = "qty"
) -> DataFrame:
    """Sum per series and day; NULL days drop; a day of only NULLs sums to NULL."""
    return (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(*keys, F.col(date_col).alias("date"))
        .agg(F.sum(value_col).alias("qty"))
    )


def history_points(history: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Daily points of the prepared series history (``dd/MM/yyyy`` days)."""
    rows = history.select(parse_slash_day("date_text").alias("date"), "qty", *SERIES_KEYS)
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.filter(F.col("date") <= F.lit(end).cast("date"))
    return daily_points(rows, SERIES_KEYS)


def series_arrays(
    points: DataFrame, keys: Sequence[str], end: dt.date | str | Column | None = None,
    where: Column | None = None, totals: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per series: ``first`` day, length ``n`` and dense daily values ``ys``.

    Days without a point (or whose points are all NULL) are 0.  The span runs
    from the series' first day to its last day, or to ``end`` when later.  With
    ``where`` only these points make the series; one without any has a NULL ``first``.
    ``totals`` are further aggregates over all points, as columns by name.
    """
    keys, totals = list(keys), totals or {}
    counted = F.struct("date", "qty") if where is None else F.when(where, F.struct("date", "qty"))
    grouped = points.groupBy(*keys).agg(
        F.min(counted["date"]).alias("first"),
        F.max(counted["date"]).alias("_last"),
        F.map_from_entries(F.collect_list(counted)).alias("_m"),
        *[total.alias(name) for name, total in totals.items()],
    )
    last = F.col("_last") if end is None else F.greatest(F.col("_last"), F.lit(end).cast("date"))
    grouped = grouped.withColumn("n", (F.datediff(last, F.col("first")) + 1).cast("int"))
    ys = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda i: F.coalesce(F.try_element_at(F.col("_m"), F.date_add(F.col("first"), i)), F.lit(0.0)),
    )
    return grouped.select(*keys, "first", "n", ys.alias("ys"), *totals)


def sparse_series(points: DataFrame, keys: Sequence[str], end: dt.date | str | None = None) -> DataFrame:
    """One row per series without densifying: ``first``, length ``n`` and the
    days that have points as offsets ``_days`` with their values ``_vals``.

    The compact form of :func:`series_arrays` for many sparse series (a small
    town sells on few days); consumers fill the missing days with 0.
    """
    keys = list(keys)
    grouped = points.groupBy(*keys).agg(
        F.min("date").alias("first"),
        F.max("date").alias("_last"),
        F.collect_list(F.struct("date", "qty")).alias("_pts"),
    )
    last = F.col("_last") if end is None else F.greatest(F.col("_last"), F.lit(end).cast("date"))
    return grouped.select(
        *keys, "first",
        (F.datediff(last, F.col("first")) + 1).cast("int").alias("n"),
        F.transform("_pts", lambda p: F.datediff(p["date"], F.col("first"))).alias("_days"),
        F.transform("_pts", lambda p: F.coalesce(p["qty"], F.lit(0.0))).alias("_vals"),
    )


def spread(arrays: DataFrame, keys: Sequence[str], per_core: int = 2) -> DataFrame:
    """Spread series rows round-robin over ``per_core`` tasks per core.

    Series rows are few and small, so adaptive execution would pack them into
    one task; the CPU-heavy fits that follow need them spread out instead.
    Round-robin (not by key): a key partitioning equal to the upstream
    aggregate's would be taken as already satisfied and coalesced away.
    ``keys`` is kept for callers that name the series.
    """
    n = max(arrays.sparkSession.sparkContext.defaultParallelism * per_core, 1)
    return arrays.repartition(n)


def at(arr: Column, i: Column) -> Column:
    """0-based element access."""
    return F.element_at(arr, i + 1)


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def series_rows(arrays: DataFrame, keys: Sequence[str], value: str = "qty") -> DataFrame:
    """Explode series arrays back to one row per series day."""
    # Outer generators infer no size filter, which would recompute the array.
    return arrays.select(
        *keys, "first", F.posexplode_outer("ys").alias("_t", value)
    ).filter(F.col("_t").isNotNull()).select(*keys, F.date_add("first", F.col("_t")).alias("date"), value)


def densify(
    df: DataFrame, keys: Sequence[str], date_col: str = "date", value_col: str = "qty",
    end: dt.date | str | None = None,
) -> DataFrame:
    """Dense daily calendar per series; missing days are 0."""
    return series_rows(series_arrays(daily_points(df, keys, date_col, value_col), keys, end), keys)


def indexed_rows(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Series arrays as rows ``keys, first, n, t, date, y`` (``t`` = days since first)."""
    rows = arrays.select(*keys, "first", "n", F.posexplode_outer("ys").alias("t", "y"))
    return rows.filter(F.col("t").isNotNull()).withColumn("date", F.date_add("first", F.col("t")))


def decompose_rows(arrays: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Classical additive decomposition of every series with at least ``2*period`` days.

    Trend is the centred moving average: ``period`` equal weights for odd
    periods, ``period + 1`` points with half weight at both ends for even
    ones; NULL for the first and last ``period // 2`` days.  Seasonal is the
    mean detrended value of the day's phase (days since the series' first day
    mod ``period``), shifted so the phase means sum to zero.  Residual is the
    rest.  The rows stay partitioned by series, so the windows add no shuffle.
    """
    keys = list(keys)
    half = period // 2
    rows = indexed_rows(arrays.filter(F.col("n") >= 2 * period), keys)
    by_day = Window.partitionBy(*keys).orderBy("t")
    centred = by_day.rowsBetween(-half, half)
    window_sum = F.sum("y").over(centred)
    if period % 2 == 0:
        window_sum = window_sum - F.lit(0.5) * (F.lag("y", half).over(by_day) + F.lead("y", half).over(by_day))
    inside = (F.col("t") >= half) & (F.col("t") < F.col("n") - half)
    rows = rows.withColumn("trend", F.when(inside, window_sum / F.lit(float(period))))
    rows = rows.withColumn("phase", F.col("t") % period)
    by_phase = Window.partitionBy(*keys, "phase")
    rows = rows.withColumn("_pm", F.avg(F.col("y") - F.col("trend")).over(by_phase)).withColumn(
        "_pc", F.count(F.lit(1)).over(by_phase)
    )
    shift = F.sum(F.col("_pm") / F.col("_pc")).over(Window.partitionBy(*keys)) / F.lit(float(period))
    rows = rows.withColumn("seasonal", F.col("_pm") - shift)
    return rows.select(
        *keys, "t", "phase", "date",
        F.col("y").alias("observed"), "trend", "seasonal",
        (F.col("y") - F.col("trend") - F.col("seasonal")).alias("residual"),
    )


def decompose(arrays: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """One row per series day: observed, trend, seasonal, residual."""
    return decompose_rows(arrays, keys, period).select(
        *keys, "date", "observed", "trend", "seasonal", "residual"
    )


def residual_outliers(decomposed_rows: DataFrame, keys: Sequence[str], k: float = 3.0) -> DataFrame:
    """Days whose residual exceeds ``k`` population standard deviations of their series.

    The decomposition rows are still partitioned by series, so the window
    needs no new shuffle.
    """
    w = Window.partitionBy(*keys)
    sd = F.stddev_pop("residual").over(w)
    return (
        decomposed_rows.withColumn("_sd", sd)
        .filter((F.col("_sd") > 0) & (F.abs("residual") > F.lit(k) * F.col("_sd")))
        .select(*keys, "date", "observed", "residual", (F.col("residual") / F.col("_sd")).alias("z"))
    )


def head_tail(arrays: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` earliest and ``n`` latest days of every series (a day may be in both)."""
    keys = list(keys)
    size = F.least("n", F.lit(n))

    def end(name: str, skipped: Column) -> Column:
        values = F.slice("ys", skipped + 1, size)
        return F.transform(
            values, lambda y, t: F.struct(F.lit(name).alias("end"), F.date_add("first", skipped + t).alias("date"), y.alias("qty"))
        )

    return arrays.select(*keys, F.inline(F.concat(end("head", F.lit(0)), end("tail", F.col("n") - size))))


def timeline(actual_rows: DataFrame, forecast_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """History and forecast on one table, tagged by ``kind``."""
    return actual_rows.select(*keys, "date", F.lit("actual").alias("kind"), F.col("qty").alias("value")).unionByName(
        forecast_rows.select(*keys, "date", F.lit("forecast").alias("kind"), F.col("forecast").alias("value"))
    )


def combine(actuals: DataFrame, forecasts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Actuals and forecasts in one table (``UNION ALL``), tagged by ``kind``."""
    return actuals.select(*columns, F.lit("actual").alias("kind")).unionByName(
        forecasts.select(*columns, F.lit("forecast").alias("kind"))
    )
