"""Series queries: densify, decompose, Holt-Winters fits, forecasts and backtests.

The prepared series history is summed per series and day and collected into
one dense array per series (``series_arrays``); every query below is a
higher-order expression over those arrays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.functions import city_name, code, parse_day, parse_slash_day, week_bucket
from monthend.functions.dates import as_date, month_end_of, reference_day_of
from monthend.operators import aggregates as agg
from monthend.operators import holt_winters as hw
from monthend.operators import series as S
from monthend.operators.filters import SALES_DETAILS
from monthend.plans import sales as _sales
from monthend.plans.sqlparts import slash_day as _sd
from monthend.plans.sqlparts import SALES_DETAILS as _DET
from monthend.plans.sqlparts import code as _c
from monthend.plans.sqlparts import day as _day
from monthend.plans.sqlparts import week as _week
from monthend.sources import read_sales_records, read_table

KEYS = S.SERIES_KEYS
# Run date of the month-end forecasts when none is given.
AS_OF = "2024-12-21"
# First day of the training history.
HISTORY_START = "2023-06-01"
# Cutoff and horizon of the hold-out backtest (one month held out).
CUTOFF = "2023-08-01"
HOLDOUT_DAYS = 31
# Given smoothing parameters (level, trend, season).
ALPHA, BETA, GAMMA = 0.5, 0.1, 0.2

# The series forecast every day: indicator x product x unit x management unit.
GRID = {
    "indicator": ["VL"],
    "product": ["FIBRA", "NOVA FIBRA"],
    "unit": ["VAREJO", "EMPRESARIAL"],
    "management": ["RSE", "RCS", "RNN", "TLV", "WEB", "OUTROS NACIONAIS"],
}


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "series_history")


def history_arrays(spark: SparkSession, folder: str, start=None, end=None, fill_to=None) -> DataFrame:
    points = S.history_points(_history(spark, folder), start, end)
    return S.series_arrays(points, KEYS, fill_to)


def series_grid(spark: SparkSession, grid: dict[str, Sequence[str]] = GRID) -> DataFrame:
    """The requested series as a table: the product of the value lists."""
    out = spark.range(1)
    for name, values in grid.items():
        out = out.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return out.select(*grid.keys())


def restrict(df: DataFrame, grid: DataFrame) -> DataFrame:
    """Rows of ``df`` whose series is in ``grid`` (exact equality)."""
    return df.join(grid, list(grid.columns), "left_semi")


# ---------------------------------------------------------------- simple series


def densify_daily(spark: SparkSession, folder: str, end: dt.date | str | None = None) -> DataFrame:
    """Dense daily calendar per series; missing days 0, extended to ``end`` if later."""
    return S.series_rows(history_arrays(spark, folder, fill_to=end), KEYS)


def history_since(spark: SparkSession, folder: str, start: str = HISTORY_START) -> DataFrame:
    """History rows from ``start`` onward, day parsed."""
    rows = agg.history_rows(_history(spark, folder))
    return rows.filter(F.col("date") >= F.lit(start).cast("date"))


def training_history(spark: SparkSession, folder: str, start: str = HISTORY_START) -> DataFrame:
    """Daily history per series from ``start``."""
    return agg.training_history(_history(spark, folder), start)


def slice_series(
    spark: SparkSession, folder: str, indicator: str = "VL", product: str | None = None,
    unit: str | None = None, management: str | None = None,
) -> DataFrame:
    """Daily totals of one indicator; unset filters are summed over."""
    rows = agg.history_rows(_history(spark, folder)).filter(F.col("date").isNotNull())
    kept = rows.filter(F.col("indicator") == indicator)
    for c, v in (("product", product), ("unit", unit), ("management", management)):
        if v is not None:
            kept = kept.filter(F.col(c) == v)
    return kept.groupBy("date").agg(agg.sum0("qty").alias("qty"))


def series_grid_restrict(spark: SparkSession, folder: str) -> DataFrame:
    """History rows of the requested series grid only."""
    rows = agg.history_rows(_history(spark, folder))
    return restrict(rows, series_grid(spark)).select("date", "qty", *KEYS)


def series_grid_missing(spark: SparkSession, folder: str, start: str | None = HISTORY_START) -> DataFrame:
    """Requested series with no history at all (from ``start``)."""
    rows = agg.history_rows(_history(spark, folder))
    if start is not None:
        rows = rows.filter(F.col("date") >= F.lit(start).cast("date"))
    present = rows.select(*KEYS).distinct()
    return series_grid(spark).join(present, KEYS, "left_anti")


def stale_series_report(spark: SparkSession, folder: str, as_of: str = AS_OF, start: str = HISTORY_START) -> DataFrame:
    """Series whose history has no row on the reference day."""
    r = reference_day_of(as_of)
    rows = agg.history_rows(_history(spark, folder)).filter(
        (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(r))
    )
    last = rows.groupBy(*KEYS).agg(F.max("date").alias("last_date"))
    return last.filter(F.col("last_date") < F.lit(r)).withColumn(
        "days_stale", F.datediff(F.lit(r), F.col("last_date")).cast("int")
    )


def series_head_tail(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """First and last ``n`` days of each zero-filled series."""
    return S.head_tail(history_arrays(spark, folder), KEYS, n)


def split_train_test(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Every dense series day tagged train (before ``cutoff``) or test."""
    rows = S.series_rows(history_arrays(spark, folder), KEYS)
    return rows.withColumn(
        "part", F.when(F.col("date") < F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("test"))
    )


# ---------------------------------------------------------------- decomposition


def decompose_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Classical additive decomposition of every series, period 7."""
    return S.decompose(history_arrays(spark, folder), KEYS, 7)


def decompose_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Classical additive decomposition of every series, period 30."""
    return S.decompose(history_arrays(spark, folder), KEYS, 30)


def residual_anomaly_days(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Days whose weekly residual exceeds ``k`` standard deviations of their series."""
    return S.residual_outliers(decompose_weekly(spark, folder), KEYS, k)


def territory_series(fact: DataFrame, indicator: str = "VL") -> DataFrame:
    pts = (
        fact.filter(code("indicator") == indicator)
        .select(code("territory").alias("territory"), parse_day("date_text").alias("date"), "qty")
        .filter(F.col("territory").isNotNull())
    )
    return S.series_arrays(S.daily_points(pts, ["territory"]), ["territory"])


def territory_weekly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly seasonal profile of daily VL sales per territory (1 = Monday)."""
    dec = S.decompose_rows(territory_series(read_sales_records(spark, folder)), ["territory"], 7)
    return dec.filter(F.col("t") < 7).select(
        "territory", agg.iso_weekday("date").alias("weekday"), "seasonal"
    )


# ---------------------------------------------------------------- Holt-Winters


def holt_winters_fit_given(spark: SparkSession, folder: str, a=ALPHA, c=BETA, g=GAMMA) -> DataFrame:
    """Given-parameter fit of every series: final level, trend, next seasons and sse."""
    fit = hw.fit_given(history_arrays(spark, folder), KEYS, a, c, g)
    return fit.select(*KEYS, "n", "status", "level", "trend", "season", "sse")


def holt_winters_forecast_given(spark: SparkSession, folder: str, h: int = 7, a=ALPHA, c=BETA, g=GAMMA) -> DataFrame:
    """Forecast ``h`` days after each series' last value with given parameters."""
    fit = hw.fit_given(history_arrays(spark, folder), KEYS, a, c, g, horizon=h)
    return hw.forecast_rows(fit, KEYS)


def holt_winters_fit_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-searched parameters of every series."""
    fit = hw.fit_grid(history_arrays(spark, folder), KEYS)
    return fit.select(*KEYS, "n", "status", "alpha", "beta", "gamma", "sse")


def holt_winters_fit_estimated(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated parameters and initial states of every series."""
    fit = hw.fit_estimated(history_arrays(spark, folder), KEYS)
    return fit.select(*KEYS, "n", "status", "alpha", "beta", "gamma", "l0", "b0", "s0", "sse")


def month_end_arrays(spark: SparkSession, folder: str, as_of=AS_OF, start: str = HISTORY_START, grid=None,
                     anchor: str = "reference_day") -> DataFrame:
    """Grid series from ``start`` to the reference day.

    ``anchor="reference_day"`` zero-fills every series through the reference
    day, so forecasts start the day after it; ``"last_observation"`` keeps
    each series ending at its last day with sales, as a plain refit does (a
    stale series then stops short of month end).
    """
    r = reference_day_of(as_of)
    points = restrict(S.history_points(_history(spark, folder), start, r), grid if grid is not None else series_grid(spark))
    return S.series_arrays(points, KEYS, r if anchor == "reference_day" else None)


def month_end_horizon(as_of) -> int:
    r = reference_day_of(as_of)
    return (month_end_of(r) - r).days


def month_end_forecast_given(spark: SparkSession, folder: str, as_of: str = AS_OF, a=ALPHA, c=BETA, g=GAMMA,
                             anchor: str = "reference_day") -> DataFrame:
    """Given-parameter forecast of every grid series from the reference day to month end."""
    arrays = month_end_arrays(spark, folder, as_of, anchor=anchor)
    fit = hw.fit_given(arrays, KEYS, a, c, g, horizon=month_end_horizon(as_of))
    return hw.forecast_rows(fit, KEYS).drop("step")


def month_end_forecast_estimated(spark: SparkSession, folder: str, as_of: str = AS_OF,
                                 anchor: str = "reference_day") -> DataFrame:
    """Forecast of every grid series to month end with per-series estimated parameters."""
    arrays = month_end_arrays(spark, folder, as_of, anchor=anchor)
    fit = hw.fit_estimated(arrays, KEYS, horizon=month_end_horizon(as_of))
    rows = hw.forecast_rows(fit.withColumn("_p", F.struct("alpha", "beta", "gamma")), KEYS + ["_p"])
    return rows.select(*KEYS, "date", "forecast", "_p.alpha", "_p.beta", "_p.gamma")


def city_series_month_end_forecast(spark: SparkSession, folder: str, as_of: str = AS_OF, a=ALPHA, c=BETA, g=GAMMA) -> DataFrame:
    """Given-parameter month-end forecast of every product, territory, city and channel series."""
    r = reference_day_of(as_of)
    keys = ["product", "territory", "city", "channel"]
    fact = read_sales_records(spark, folder)
    pts = (
        fact.filter((code("indicator") == "VL") & code("detail").isin(*SALES_DETAILS))
        .select(
            code("product").alias("product"), code("territory").alias("territory"),
            city_name("city").alias("city"), code("channel").alias("channel"),
            parse_day("date_text").alias("date"), "qty",
        )
        .filter(F.col("date") <= F.lit(r))
    )
    series = S.sparse_series(S.daily_points(pts, keys), keys, r)
    fit = hw.fit_given_batched(series, keys, a, c, g, horizon=month_end_horizon(as_of))
    return hw.forecast_rows(fit, keys).drop("step")


# ---------------------------------------------------------------- backtests


def training_part(arrays: DataFrame, keys: list[str], cutoff: Column, horizon: int) -> DataFrame:
    """Each series cut before ``cutoff`` (``ys``, ``n``), with the ``horizon``
    held-out actuals after it as ``_act`` (NULL past the series' last day)."""
    ntr = F.least(F.greatest(F.datediff(cutoff, F.col("first")), F.lit(0)), F.col("n")).cast("int")
    cut = arrays.select(*keys, "first", ntr.alias("_ntr"), F.col("n").alias("_n_all"), "ys")
    act = F.transform(
        F.sequence(F.lit(0), F.lit(horizon - 1)),
        lambda k: F.when(F.col("_ntr") + k < F.col("_n_all"), S.at(F.col("ys"), F.col("_ntr") + k)),
    ) if horizon > 0 else F.array().cast("array<double>")
    cut = cut.withColumn("_act", act)
    return cut.select(
        *keys, "first", F.col("_ntr").alias("n"), F.slice("ys", 1, F.col("_ntr")).alias("ys"), "_act",
    )


def aligned_forecasts(fit: DataFrame, keys: list[str]) -> DataFrame:
    """Forecast rows of a fitted training part next to the held-out actuals and their error."""
    def row(f: Column, k: Column) -> Column:
        actual = F.element_at(F.col("_act"), k + 1)
        return F.struct(
            F.date_add(F.col("first"), F.col("n") + k).alias("date"),
            f.alias("forecast"),
            actual.alias("actual"),
            (actual - f).alias("error"),
        )

    rows = fit.filter(F.col("status") == "ok").select(*keys, F.inline_outer(F.transform("_state.forecast", row)))
    return rows.filter(F.col("date").isNotNull())


def holdout(arrays: DataFrame, keys: list[str], cutoff: Column, horizon: int, a, c, g, batched: bool = False) -> DataFrame:
    """Fit on days before ``cutoff``, forecast ``horizon`` days after the last
    training day, and align each forecast with the dense actual.

    ``batched`` runs the fits as vectorised recurrences (same results), for
    many fits at once such as one per series and cutoff.
    """
    train = training_part(arrays, keys, cutoff, horizon).filter(F.col("n") >= 2 * hw.PERIOD)
    fitter = hw.fit_given_batched if batched else hw.fit_given
    fit = fitter(train, keys + ["_act"], a, c, g, horizon=horizon)
    return aligned_forecasts(fit, keys)


def backtest_holdout_given(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF, h: int = HOLDOUT_DAYS, a=ALPHA, c=BETA, g=GAMMA
) -> DataFrame:
    """Given-parameter hold-out forecast aligned with the actuals."""
    return holdout(history_arrays(spark, folder), KEYS, F.lit(as_date(cutoff)), h, a, c, g)


def error_summary(aligned: DataFrame, keys: list[str]) -> DataFrame:
    ok = aligned.filter(F.col("actual").isNotNull())
    return ok.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("error").alias("bias"),
    )


def backtest_error_summary(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF, h: int = HOLDOUT_DAYS, a=ALPHA, c=BETA, g=GAMMA
) -> DataFrame:
    """MAE, RMSE and bias of the given-parameter hold-out forecast per series."""
    return error_summary(backtest_holdout_given(spark, folder, cutoff, h, a, c, g), KEYS)


def rolling_origin_backtest(
    spark: SparkSession, folder: str, first: str = "2024-01-01", last: str = "2024-12-01",
    h: int = 7, a=ALPHA, c=BETA, g=GAMMA,
) -> DataFrame:
    """The given-parameter hold-out repeated at a cutoff every 7th day, scored per cutoff."""
    d0, d1 = as_date(first), as_date(last)
    cutoffs = [d0 + dt.timedelta(days=i) for i in range(0, (d1 - d0).days + 1, 7)]
    arrays = history_arrays(spark, folder).withColumn(
        "cutoff", F.explode(F.array(*[F.lit(d) for d in cutoffs]))
    )
    aligned = holdout(arrays, KEYS + ["cutoff"], F.col("cutoff"), h, a, c, g, batched=True)
    return error_summary(aligned, KEYS + ["cutoff"]).drop("bias")


def backtest_holdout_estimated(spark: SparkSession, folder: str, cutoff: str = CUTOFF, h: int = HOLDOUT_DAYS) -> DataFrame:
    """Hold-out backtest with parameters estimated on the training part."""
    train = training_part(history_arrays(spark, folder), KEYS, F.lit(as_date(cutoff)), h)
    fit = hw.fit_estimated(train.filter(F.col("n") >= 2 * hw.PERIOD), KEYS + ["_act"], horizon=h)
    rows = aligned_forecasts(fit.withColumn("_p", F.struct("alpha", "beta", "gamma")), KEYS + ["_p"])
    return rows.select(*KEYS, "_p.alpha", "_p.beta", "_p.gamma", "date", "forecast", "actual", "error")


def forecast_timeline(spark: SparkSession, folder: str, h: int = 7, a=ALPHA, c=BETA, g=GAMMA) -> DataFrame:
    """History and ``h``-day forecast of every series on one labelled timeline."""
    arrays = history_arrays(spark, folder)
    fit = hw.fit_given(arrays, KEYS, a, c, g, horizon=h)
    return S.timeline(S.series_rows(arrays, KEYS), hw.forecast_rows(fit, KEYS), KEYS)


# ---------------------------------------------------------------- projection pieces


def with_net(rows: DataFrame, deflator: DataFrame, qty: str = "qty") -> DataFrame:
    """Add ``week``, ``pct`` and ``qty_vll = qty * (1 + pct)`` to daily VL rows.

    The deflator has one row per product, unit, management and week bucket,
    so every input row stays one row; no deflator row gives NULL.
    """
    d = deflator.select("product", "unit", "management", "week", "pct")
    j = rows.withColumn("week", week_bucket("date")).join(d, ["product", "unit", "management", "week"], "left")
    return j.withColumn("qty_vll", F.col(qty) * (F.lit(1.0) + F.col("pct")))


def apply_deflator_table(forecasts: DataFrame, deflator: DataFrame) -> DataFrame:
    """Net projection ``qty_vll = qty_vl * (1 + pct)`` on forecast days.

    Forecasts join the deflator on product, unit, management and the week
    bucket of their date; a missing deflator row or ``pct`` gives NULL.
    """
    f = forecasts.select("date", "product", "unit", "management", F.col("forecast").alias("qty_vl")).withColumn(
        "week", week_bucket("date")
    )
    d = deflator.select("product", "unit", "management", "week", "pct")
    j = f.join(d, ["product", "unit", "management", "week"], "left")
    return j.select(
        "date", "product", "unit", "management", "week", "qty_vl", "pct",
        (F.col("qty_vl") * (F.lit(1.0) + F.col("pct"))).alias("qty_vll"),
    )


def apply_deflator(
    spark: SparkSession, folder: str, as_of: str = AS_OF, base_month: str = "202308", a=ALPHA, c=BETA, g=GAMMA
) -> DataFrame:
    """Net-sales projection from the given-parameter month-end sales forecasts."""
    from monthend.plans.sales import deflator

    fc = month_end_forecast_given(spark, folder, as_of, a, c, g)
    return apply_deflator_table(fc, deflator(spark, folder, [base_month]))


def month_to_date(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Daily actuals of ``as_of``'s month up to the reference day."""
    from monthend.plans.sales import daily_actuals

    r = reference_day_of(as_of)
    month = as_date(as_of).strftime("%Y%m")
    return daily_actuals(spark, folder, month).filter(F.col("date") <= F.lit(r))


STAGING_COLUMNS = ["date", "indicator", "product", "unit", "management", "qty"]


def combine_actuals_forecasts(spark: SparkSession, folder: str, as_of: str = AS_OF, a=ALPHA, c=BETA, g=GAMMA) -> DataFrame:
    """Month-to-date actuals and given-parameter month-end forecasts, tagged by kind."""
    actual = month_to_date(spark, folder, as_of)
    fc = month_end_forecast_given(spark, folder, as_of, a, c, g).withColumnRenamed("forecast", "qty")
    return S.combine(actual, fc, STAGING_COLUMNS)


def forecast_vs_upstream_projection(spark: SparkSession, folder: str, as_of: str = AS_OF, a=ALPHA, c=BETA, g=GAMMA) -> DataFrame:
    """Our month-end VL forecasts against the upstream daily projection, per date,
    product and management, over the forecast dates."""
    fc = (
        month_end_forecast_given(spark, folder, as_of, a, c, g)
        .groupBy("date", "product", "management").agg(F.sum("forecast").alias("forecast"))
    )
    r = reference_day_of(as_of)
    end = month_end_of(r)
    proj = (
        read_table(spark, folder, "daily_projection")
        .filter((F.col("indicator") == "VL") & F.col("management").isNotNull()
                & (F.col("date") > F.lit(r)) & (F.col("date") <= F.lit(end)))
        .groupBy("date", "product", "management").agg(F.sum("qty_final").alias("projection"))
    )
    j = fc.join(proj, ["date", "product", "management"], "full_outer")
    return j.select("date", "product", "management", "forecast", "projection",
                    (F.col("forecast") - F.col("projection")).alias("diff"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_HIST = f"(SELECT {_sd('date_text')} AS date, qty, indicator, product, unit, management FROM series_history)"
_GRID = " UNION ALL ".join(
    f"SELECT '{i}' AS indicator, '{p}' AS product, '{u}' AS unit, '{m}' AS management"
    for i in GRID["indicator"] for p in GRID["product"] for u in GRID["unit"] for m in GRID["management"]
)
_POINTS = f"""(
  SELECT indicator, product, unit, management, date, sum(qty) AS qty FROM {_HIST}
  WHERE date IS NOT NULL GROUP BY ALL
)"""
_DENSE = f"""(
  SELECT s.indicator, s.product, s.unit, s.management, CAST(d.day AS DATE) AS date, coalesce(p.qty, 0) AS qty
  FROM (SELECT indicator, product, unit, management, min(date) AS lo, max(date) AS hi FROM {_POINTS} GROUP BY ALL) AS s,
       LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS day) AS d
  LEFT JOIN {_POINTS} AS p
    ON p.indicator = s.indicator AND p.product = s.product AND p.unit = s.unit
   AND p.management IS NOT DISTINCT FROM s.management AND p.date = CAST(d.day AS DATE)
)"""

HISTORY_SINCE_SQL = f"SELECT * FROM {_HIST} WHERE date >= DATE '{HISTORY_START}'"

TRAINING_HISTORY_SQL = f"""
SELECT date, indicator, product, unit, management, sum(qty) AS qty FROM {_HIST}
WHERE date >= DATE '{HISTORY_START}' GROUP BY ALL
"""

SLICE_SERIES_SQL = f"""
SELECT date, coalesce(sum(qty), 0) AS qty FROM {_HIST} WHERE date IS NOT NULL AND indicator = 'VL' GROUP BY date
"""

SERIES_GRID_RESTRICT_SQL = f"""
SELECT h.date, h.qty, h.indicator, h.product, h.unit, h.management FROM {_HIST} AS h
WHERE (h.indicator, h.product, h.unit, h.management) IN (SELECT (indicator, product, unit, management) FROM ({_GRID}))
"""

SERIES_GRID_MISSING_SQL = f"""
SELECT g.* FROM ({_GRID}) AS g WHERE NOT EXISTS (
  SELECT 1 FROM {_HIST} AS h WHERE h.date >= DATE '{HISTORY_START}' AND h.indicator = g.indicator
    AND h.product = g.product AND h.unit = g.unit AND h.management = g.management)
"""

STALE_SERIES_REPORT_SQL = f"""
SELECT indicator, product, unit, management, last_date,
       CAST(DATE '{reference_day_of(AS_OF)}' - last_date AS INTEGER) AS days_stale
FROM (SELECT indicator, product, unit, management, max(date) AS last_date FROM {_HIST}
      WHERE date >= DATE '{HISTORY_START}' AND date <= DATE '{reference_day_of(AS_OF)}' GROUP BY ALL)
WHERE last_date < DATE '{reference_day_of(AS_OF)}'
"""

SERIES_HEAD_TAIL_SQL = f"""
SELECT indicator, product, unit, management, 'head' AS "end", date, qty FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator, product, unit, management ORDER BY date) AS r FROM {_DENSE}
) WHERE r <= 5
UNION ALL
SELECT indicator, product, unit, management, 'tail' AS "end", date, qty FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator, product, unit, management ORDER BY date DESC) AS r FROM {_DENSE}
) WHERE r <= 5
"""

DENSIFY_DAILY_SQL = f"SELECT * FROM {_DENSE}"

SPLIT_TRAIN_TEST_SQL = f"""
SELECT *, CASE WHEN date < DATE '{CUTOFF}' THEN 'train' ELSE 'test' END AS part FROM {_DENSE}
"""

DECOMPOSE_WEEKLY_SQL = f"""
WITH d AS (
  SELECT *, row_number() OVER w - 1 AS t, count(*) OVER (PARTITION BY indicator, product, unit, management) AS n,
         avg(qty) OVER (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS ma
  FROM {_DENSE} WINDOW w AS (PARTITION BY indicator, product, unit, management ORDER BY date)
), tr AS (
  SELECT *, CASE WHEN t >= 3 AND t < n - 3 THEN ma END AS trend, t % 7 AS phase FROM d WHERE n >= 14
), pm AS (
  SELECT indicator, product, unit, management, phase, avg(qty - trend) AS m FROM tr GROUP BY ALL
), sh AS (
  SELECT *, m - avg(m) OVER (PARTITION BY indicator, product, unit, management) AS seasonal FROM pm
)
SELECT tr.indicator, tr.product, tr.unit, tr.management, tr.date, tr.qty AS observed, tr.trend, sh.seasonal,
       tr.qty - tr.trend - sh.seasonal AS residual
FROM tr JOIN sh ON tr.indicator = sh.indicator AND tr.product = sh.product AND tr.unit = sh.unit
 AND tr.management IS NOT DISTINCT FROM sh.management AND tr.phase = sh.phase
"""


# ---------------------------------------------------------------- further reports


def month_end_forecast_grid(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Month-end forecast of every grid series with grid-searched parameters.

    The middle ground between given and estimated parameters: each series
    takes the 0.1-grid triple with the least one-step error (simple start),
    and the same fold then runs once more with it to produce the forecasts.
    """
    arrays = month_end_arrays(spark, folder, as_of)
    best = hw.fit_grid(arrays, KEYS, keep_series=True).select(*KEYS, "first", "n", "ys", "status", "alpha", "beta", "gamma")
    start = hw.with_simple_start(best)
    st = hw.fold(F.col("ys"), F.col("_l0"), F.col("_b0"), F.col("_s0"), F.col("alpha"), F.col("beta"),
                 F.col("gamma"), horizon=month_end_horizon(as_of))
    fit = start.withColumn("_state", F.when(F.col("status") == "ok", st)).withColumn(
        "_p", F.struct("alpha", "beta", "gamma")
    )
    rows = hw.forecast_rows(fit, KEYS + ["_p"])
    return rows.select(*KEYS, "date", "forecast", "_p.alpha", "_p.beta", "_p.gamma")


def net_projection_report(spark: SparkSession, folder: str, as_of: str = AS_OF, base_month: str = "202308") -> DataFrame:
    """The run month per day and series: actual VL up to the reference day, then
    the estimated VL forecast, each with the deflator-implied net quantity.

    ``kind`` tells actual from forecast; ``qty_vll`` is NULL where the series
    has no deflator for that week bucket.
    """
    from monthend.plans.sales import deflator

    actual = month_to_date(spark, folder, as_of).select("date", *KEYS, F.col("qty").alias("qty_vl"))
    fit = hw.fit_estimated(month_end_arrays(spark, folder, as_of), KEYS, horizon=month_end_horizon(as_of))
    fc = hw.forecast_rows(fit, KEYS).select("date", *KEYS, F.col("forecast").alias("qty_vl"))
    both = actual.withColumn("kind", F.lit("actual")).unionByName(fc.withColumn("kind", F.lit("forecast")))
    net = with_net(both, deflator(spark, folder, [base_month]), "qty_vl")
    return net.select("date", *KEYS, "kind", "qty_vl", "week", "pct", "qty_vll")


def forecast_accuracy_by_management(
    spark: SparkSession, folder: str, cutoff: str = CUTOFF, h: int = HOLDOUT_DAYS
) -> DataFrame:
    """Hold-out accuracy of the estimated fit per indicator and management unit.

    Forecast and actual are summed over the unit's series per day before
    scoring, so the error is the one a channel manager sees.
    """
    rows = backtest_holdout_estimated(spark, folder, cutoff, h).filter(F.col("actual").isNotNull())
    daily = rows.groupBy("indicator", "management", "date").agg(
        F.sum("forecast").alias("forecast"), F.sum("actual").alias("actual"), F.count(F.lit(1)).alias("series")
    )
    err = F.col("actual") - F.col("forecast")
    return daily.groupBy("indicator", "management").agg(
        F.max("series").alias("series"),
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
        F.try_divide(F.sum(F.abs(err)), F.sum(F.abs("actual"))).alias("wape"),
    )


def _hw_sql(dense: str, a=ALPHA, c=BETA, g=GAMMA, keys: Sequence[str] = tuple(KEYS), lanes: str | None = None,
            lanes_on: str | None = None) -> str:
    """Recursive CTE running the recurrence over ``dense`` (``keys..., date, qty``).

    One final state per series; with ``lanes`` (a relation of ``pa, pc, pg``)
    every series runs once per parameter row, carried in the state, or with
    ``lanes_on`` once per matching row (per-series parameters).
    """
    k = ", ".join(keys)
    rk = ", ".join(f"r.{x}" for x in keys)
    on = " AND ".join(f"r.{x} IS NOT DISTINCT FROM d.{x}" for x in keys)
    seasons = ", ".join(f"s{j}" for j in range(7))
    init_s = ", ".join(f"y{j} - l0 AS s{j}" for j in range(7))
    rot = ", ".join(f"r.s{j} AS s{j - 1}" for j in range(1, 7))
    one = "CAST(1 AS DOUBLE)"
    if lanes is None:
        a, c, g = (f"CAST({v} AS DOUBLE)" for v in (a, c, g))
        carry, init_p, src = "", "", "st"
    else:
        a, c, g = "r.pa", "r.pc", "r.pg"
        carry, init_p = "r.pa, r.pc, r.pg, ", "pa, pc, pg, "
        src = f"st JOIN {lanes} ON {lanes_on}" if lanes_on else f"st, {lanes}"
    init_k = ", ".join(f"st.{x}" for x in keys) if lanes_on else k
    new_l = f"({a} * (d.qty - r.s0) + ({one} - {a}) * (r.l + r.b))"
    return f"""
WITH RECURSIVE d AS (
  SELECT {k}, date, qty, CAST(row_number() OVER (PARTITION BY {k} ORDER BY date) - 1 AS INTEGER) AS t,
         count(*) OVER (PARTITION BY {k}) AS n, min(date) OVER (PARTITION BY {k}) AS first
  FROM {dense}
), st AS (
  SELECT {k}, any_value(n) AS n, any_value(first) AS first,
         {", ".join(f"sum(qty) FILTER (WHERE t = {j}) AS y{j}" for j in range(7))},
         sum(qty) FILTER (WHERE t < 7) / CAST(7 AS DOUBLE) AS l0,
         (sum(qty) FILTER (WHERE t >= 7 AND t < 14) / CAST(7 AS DOUBLE)
          - sum(qty) FILTER (WHERE t < 7) / CAST(7 AS DOUBLE)) / CAST(7 AS DOUBLE) AS b0
  FROM d GROUP BY ALL
), r AS (
  SELECT {init_k}, {init_p}n, first, 0 AS t, l0 AS l, b0 AS b, {init_s}, CAST(0 AS DOUBLE) AS sse FROM {src} WHERE n >= 14
  UNION ALL
  SELECT {rk}, {carry}r.n, r.first, r.t + 1,
         {new_l},
         {c} * ({new_l} - r.l) + ({one} - {c}) * r.b,
         {rot},
         {g} * (d.qty - r.l - r.b) + ({one} - {g}) * r.s0,
         r.sse + (d.qty - r.l - r.b - r.s0) * (d.qty - r.l - r.b - r.s0)
  FROM r JOIN d ON {on} AND d.t = r.t
)
SELECT {k}, {init_p}n, first, l, b, sse, [{seasons}] AS season FROM r WHERE t = n
"""


_FINAL = _hw_sql(_DENSE)

HOLT_WINTERS_FIT_GIVEN_SQL = f"""
WITH f AS ({_FINAL}), s AS (SELECT indicator, product, unit, management, count(*) AS n FROM {_DENSE} GROUP BY ALL)
SELECT s.indicator, s.product, s.unit, s.management, CAST(s.n AS INTEGER) AS n,
       CASE WHEN s.n < 14 THEN 'too_short' ELSE 'ok' END AS status,
       f.l AS level, f.b AS trend, f.season, f.sse
FROM s LEFT JOIN f ON s.indicator = f.indicator AND s.product = f.product AND s.unit = f.unit
  AND s.management IS NOT DISTINCT FROM f.management
"""

HOLT_WINTERS_FORECAST_GIVEN_SQL = f"""
SELECT indicator, product, unit, management, first + CAST(n - 1 + k AS INTEGER) AS date, CAST(k AS INTEGER) AS step,
       l + k * b + season[((k - 1) % 7) + 1] AS forecast
FROM ({_FINAL}), range(1, 8) AS h(k)
"""

_R = reference_day_of(AS_OF)
_ME_POINTS = f"""(
  SELECT h.indicator, h.product, h.unit, h.management, h.date, sum(h.qty) AS qty FROM {_HIST} AS h
  WHERE h.date >= DATE '{HISTORY_START}' AND h.date <= DATE '{_R}'
    AND (h.indicator, h.product, h.unit, h.management) IN (SELECT (indicator, product, unit, management) FROM ({_GRID}))
  GROUP BY ALL
)"""
_ME_DENSE = f"""(
  SELECT s.indicator, s.product, s.unit, s.management, CAST(dd.day AS DATE) AS date, coalesce(p.qty, 0) AS qty
  FROM (SELECT indicator, product, unit, management, min(date) AS lo FROM {_ME_POINTS} GROUP BY ALL) AS s,
       LATERAL (SELECT unnest(generate_series(s.lo, DATE '{_R}', INTERVAL 1 DAY)) AS day) AS dd
  LEFT JOIN {_ME_POINTS} AS p ON p.indicator = s.indicator AND p.product = s.product AND p.unit = s.unit
   AND p.management = s.management AND p.date = CAST(dd.day AS DATE)
)"""

MONTH_END_FORECAST_GIVEN_SQL = f"""
SELECT indicator, product, unit, management, first + CAST(n - 1 + k AS INTEGER) AS date,
       l + k * b + season[((k - 1) % 7) + 1] AS forecast
FROM ({_hw_sql(_ME_DENSE)}), range(1, {month_end_horizon(AS_OF) + 1}) AS h(k)
"""

_KS = "indicator, product, unit, management"
_ON = ("a.indicator = b.indicator AND a.product = b.product AND a.unit = b.unit "
       "AND a.management IS NOT DISTINCT FROM b.management")

RESIDUAL_ANOMALY_DAYS_SQL = f"""
SELECT indicator, product, unit, management, date, observed, residual, residual / sd AS z FROM (
  SELECT *, stddev_pop(residual) OVER (PARTITION BY {_KS}) AS sd FROM ({DECOMPOSE_WEEKLY_SQL})
) WHERE sd > 0 AND abs(residual) > 3 * sd
"""

DECOMPOSE_MONTHLY_SQL = f"""
WITH d AS (
  SELECT *, row_number() OVER w - 1 AS t, count(*) OVER (PARTITION BY {_KS}) AS n,
         sum(qty) OVER (w ROWS BETWEEN 15 PRECEDING AND 15 FOLLOWING) AS s31,
         lag(qty, 15) OVER w AS back, lead(qty, 15) OVER w AS fwd
  FROM {_DENSE} WINDOW w AS (PARTITION BY {_KS} ORDER BY date)
), tr AS (
  SELECT *, CASE WHEN t >= 15 AND t < n - 15 THEN (s31 - 0.5 * (back + fwd)) / 30.0 END AS trend, t % 30 AS phase
  FROM d WHERE n >= 60
), pm AS (
  SELECT {_KS}, phase, avg(qty - trend) AS m FROM tr GROUP BY ALL
), sh AS (
  SELECT *, m - avg(m) OVER (PARTITION BY {_KS}) AS seasonal FROM pm
)
SELECT tr.indicator, tr.product, tr.unit, tr.management, tr.date, tr.qty AS observed, tr.trend, sh.seasonal,
       tr.qty - tr.trend - sh.seasonal AS residual
FROM tr JOIN sh ON tr.indicator = sh.indicator AND tr.product = sh.product AND tr.unit = sh.unit
 AND tr.management IS NOT DISTINCT FROM sh.management AND tr.phase = sh.phase
"""

FORECAST_TIMELINE_SQL = f"""
SELECT {_KS}, date, 'actual' AS kind, qty AS value FROM {_DENSE}
UNION ALL
SELECT {_KS}, first + CAST(n - 1 + k AS INTEGER) AS date, 'forecast' AS kind,
       l + k * b + season[((k - 1) % 7) + 1] AS value
FROM ({_FINAL}), range(1, 8) AS h(k)
"""

_TRAIN = f"(SELECT * FROM {_DENSE} WHERE date < DATE '{CUTOFF}')"

BACKTEST_HOLDOUT_GIVEN_SQL = f"""
WITH f AS (
  SELECT {_KS}, first + CAST(n - 1 + k AS INTEGER) AS date, l + k * b + season[((k - 1) % 7) + 1] AS forecast
  FROM ({_hw_sql(_TRAIN)}), range(1, {HOLDOUT_DAYS + 1}) AS h(k)
)
SELECT a.indicator, a.product, a.unit, a.management, a.date, a.forecast, b.qty AS actual, b.qty - a.forecast AS error
FROM f AS a LEFT JOIN {_DENSE} AS b ON {_ON} AND a.date = b.date
"""

BACKTEST_ERROR_SUMMARY_SQL = f"""
SELECT {_KS}, count(*) AS points, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM ({BACKTEST_HOLDOUT_GIVEN_SQL}) WHERE actual IS NOT NULL GROUP BY ALL
"""

_ME_MONTH = as_date(AS_OF).strftime("%Y%m")

APPLY_DEFLATOR_SQL = f"""
WITH f AS ({MONTH_END_FORECAST_GIVEN_SQL}), d AS ({_sales.DEFLATOR_SQL})
SELECT f.date, f.product, f.unit, f.management, {_week('f.date')} AS week, f.forecast AS qty_vl, d.pct,
       f.forecast * (1 + d.pct) AS qty_vll
FROM f LEFT JOIN d ON f.product = d.product AND f.unit = d.unit AND f.management = d.management
 AND {_week('f.date')} = d.week
"""

COMBINE_ACTUALS_FORECASTS_SQL = f"""
SELECT date, indicator, product, unit, management, qty, 'actual' AS kind
FROM ({_sales.DAILY_ACTUALS_SQL.replace(f"month = '{_sales.BASE_MONTH}'", f"month = '{_ME_MONTH}'")})
WHERE date <= DATE '{_R}'
UNION ALL
SELECT date, indicator, product, unit, management, forecast AS qty, 'forecast' AS kind FROM ({MONTH_END_FORECAST_GIVEN_SQL})
"""

FORECAST_VS_UPSTREAM_PROJECTION_SQL = f"""
WITH f AS (
  SELECT date, product, management, sum(forecast) AS forecast FROM ({MONTH_END_FORECAST_GIVEN_SQL}) GROUP BY ALL
), p AS (
  SELECT date, product, management, sum(qty_final) AS projection FROM daily_projection
  WHERE indicator = 'VL' AND management IS NOT NULL AND date > DATE '{_R}' AND date <= last_day(DATE '{_R}')
  GROUP BY ALL
)
SELECT coalesce(f.date, p.date) AS date, coalesce(f.product, p.product) AS product,
       coalesce(f.management, p.management) AS management, f.forecast, p.projection, f.forecast - p.projection AS diff
FROM f FULL OUTER JOIN p ON f.date = p.date AND f.product = p.product AND f.management = p.management
"""

_GRID_LANES = "(VALUES " + ", ".join(
    f"(CAST({i / 10} AS DOUBLE), CAST({j / 10} AS DOUBLE), CAST({k / 10} AS DOUBLE))" for i, j, k in hw.GRID_TENTHS
) + ") AS lanes(pa, pc, pg)"

HOLT_WINTERS_FIT_GRID_SQL = f"""
WITH f AS (
  SELECT {_KS}, arg_min(struct_pack(pa := pa, pc := pc, pg := pg, sse := sse), (round(sse, 6), pa, pc, pg)) AS w
  FROM ({_hw_sql(_DENSE, lanes=_GRID_LANES)}) GROUP BY ALL
), s AS (SELECT {_KS}, count(*) AS n FROM {_DENSE} GROUP BY ALL)
SELECT s.indicator, s.product, s.unit, s.management, CAST(s.n AS INTEGER) AS n,
       CASE WHEN s.n < 14 THEN 'too_short' ELSE 'ok' END AS status,
       f.w.pa AS alpha, f.w.pc AS beta, f.w.pg AS gamma, f.w.sse AS sse
FROM s LEFT JOIN f ON s.indicator = f.indicator AND s.product = f.product AND s.unit = f.unit
  AND s.management IS NOT DISTINCT FROM f.management
"""

_CITY_KEYS = ["product", "territory", "city", "channel"]
_CITY_POINTS = f"""(
  SELECT product, territory, city, channel, date, coalesce(sum(qty), 0) AS qty FROM (
    SELECT {_c('product')} AS product, {_c('territory')} AS territory, rtrim(city) AS city, {_c('channel')} AS channel,
           {_day('date_text')} AS date, qty
    FROM sales_records WHERE {_c('indicator')} = 'VL' AND {_c('detail')} IN {_DET}
  ) WHERE date IS NOT NULL AND date <= DATE '{_R}' GROUP BY ALL
)"""
_CITY_DENSE = f"""(
  SELECT s.product, s.territory, s.city, s.channel, CAST(dd.day AS DATE) AS date, coalesce(p.qty, 0) AS qty
  FROM (SELECT product, territory, city, channel, min(date) AS lo FROM {_CITY_POINTS} GROUP BY ALL) AS s,
       LATERAL (SELECT unnest(generate_series(s.lo, DATE '{_R}', INTERVAL 1 DAY)) AS day) AS dd
  LEFT JOIN {_CITY_POINTS} AS p ON p.product IS NOT DISTINCT FROM s.product AND p.territory IS NOT DISTINCT FROM s.territory
   AND p.city IS NOT DISTINCT FROM s.city AND p.channel IS NOT DISTINCT FROM s.channel AND p.date = CAST(dd.day AS DATE)
)"""

CITY_SERIES_MONTH_END_FORECAST_SQL = f"""
SELECT product, territory, city, channel, first + CAST(n - 1 + k AS INTEGER) AS date,
       l + k * b + season[((k - 1) % 7) + 1] AS forecast
FROM ({_hw_sql(_CITY_DENSE, keys=_CITY_KEYS)}), range(1, {month_end_horizon(AS_OF) + 1}) AS h(k)
"""

_TERR_POINTS = f"""(
  SELECT territory, date, coalesce(sum(qty), 0) AS qty FROM (
    SELECT {_c('territory')} AS territory, {_day('date_text')} AS date, qty
    FROM sales_records WHERE {_c('indicator')} = 'VL'
  ) WHERE date IS NOT NULL AND territory IS NOT NULL GROUP BY ALL
)"""

TERRITORY_WEEKLY_SEASONALITY_SQL = f"""
WITH dense AS (
  SELECT s.territory, CAST(dd.day AS DATE) AS date, coalesce(p.qty, 0) AS qty
  FROM (SELECT territory, min(date) AS lo, max(date) AS hi FROM {_TERR_POINTS} GROUP BY ALL) AS s,
       LATERAL (SELECT unnest(generate_series(s.lo, s.hi, INTERVAL 1 DAY)) AS day) AS dd
  LEFT JOIN {_TERR_POINTS} AS p ON p.territory = s.territory AND p.date = CAST(dd.day AS DATE)
), d AS (
  SELECT *, row_number() OVER w - 1 AS t, count(*) OVER (PARTITION BY territory) AS n,
         avg(qty) OVER (w ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS ma
  FROM dense WINDOW w AS (PARTITION BY territory ORDER BY date)
), tr AS (
  SELECT *, CASE WHEN t >= 3 AND t < n - 3 THEN ma END AS trend, t % 7 AS phase FROM d WHERE n >= 14
), pm AS (
  SELECT territory, phase, avg(qty - trend) AS m, min(date) AS day FROM tr GROUP BY ALL
)
SELECT territory, CAST(isodow(day) AS INTEGER) AS weekday, m - avg(m) OVER (PARTITION BY territory) AS seasonal FROM pm
"""

_ME_GRID_BEST = f"""(
  SELECT {_KS}, w.pa AS pa, w.pc AS pc, w.pg AS pg FROM (
    SELECT {_KS}, arg_min(struct_pack(pa := pa, pc := pc, pg := pg), (round(sse, 6), pa, pc, pg)) AS w
    FROM ({_hw_sql(_ME_DENSE, lanes=_GRID_LANES)}) GROUP BY ALL
  )
) AS best"""

_BEST_ON = " AND ".join(f"best.{k} IS NOT DISTINCT FROM st.{k}" for k in KEYS)

MONTH_END_FORECAST_GRID_SQL = f"""
SELECT indicator, product, unit, management, first + CAST(n - 1 + k AS INTEGER) AS date,
       l + k * b + season[((k - 1) % 7) + 1] AS forecast, pa AS alpha, pc AS beta, pg AS gamma
FROM ({_hw_sql(_ME_DENSE, lanes=_ME_GRID_BEST, lanes_on=_BEST_ON)}),
     range(1, {month_end_horizon(AS_OF) + 1}) AS h(k)
"""
