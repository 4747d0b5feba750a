"""Additive Holt-Winters (additive trend, additive season, no damping).

With period ``m``, level ``l``, trend ``b`` and seasons ``s``, each value
``y_t`` (season ``s`` of phase ``t mod m``) updates

    l' = a (y - s) + (1 - a) (l + b)
    b' = c (l' - l) + (1 - c) b
    s' = g (y - l - b) + (1 - g) s

and the one-step error is ``y - l - b - s``.  The forecast ``k`` days after
the last value ``T`` is ``l + k b + s[(T + k) mod m]``.

The recurrence is sequential inside a series, so it runs as an ``aggregate``
fold over the series array while Spark parallelises across series.  The grid
search folds every candidate inside one ``transform`` and picks the winner
with ``array_min`` — still one row per series, no shuffle and no Python.
Full estimation (:mod:`monthend.operators.estimation`) is the only Python
step; its parameters are fed back into the same fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthend.operators.series import array_sum, spread

PERIOD = 7
# Grid of the search: a, c, g in tenths from 0.1 to 0.9 with c <= a and g <= 1 - a.
GRID_TENTHS = [(i, j, k) for i in range(1, 10) for j in range(1, i + 1) for k in range(1, 10) if k <= 10 - i]


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def _horizon(h: Column | int) -> Column:
    return h if isinstance(h, Column) else F.lit(int(h))


def fold(ys: Column, l0: Column, b0: Column, s0: Column, a, c, g, m: int = PERIOD,
         horizon: Column | int | None = None) -> Column:
    """Run the recurrence over ``ys`` from level ``l0``, trend ``b0`` and seasons ``s0``.

    Returns ``struct(l, b, sse, t, season, forecast)``: the final level and
    trend, the squared one-step error sum, the number of values, the seasons
    of the ``m`` days after the last value (in date order) and, when
    ``horizon`` is given, the forecasts for ``k = 1..horizon`` days after it.

    The seasons travel as ``m`` struct fields in rotating order, so the
    current phase is always field ``s0``, a step allocates no array, and after
    the last value the fields are already the coming days' seasons in order.
    """
    a, c, g = _c(a), _c(c), _c(g)
    one = F.lit(1.0)
    names = [f"s{j}" for j in range(m)]

    def step(acc: Column, y: Column) -> Column:
        l, b, sp = acc["l"], acc["b"], acc["s0"]
        new_l = a * (y - sp) + (one - a) * (l + b)
        new_b = c * (new_l - l) + (one - c) * b
        new_sp = g * (y - l - b) + (one - g) * sp
        err = y - l - b - sp
        rotated = [acc[names[j]].alias(names[j - 1]) for j in range(1, m)] + [new_sp.alias(names[m - 1])]
        return F.struct(
            new_l.alias("l"), new_b.alias("b"), *rotated,
            (acc["sse"] + err * err).alias("sse"), (acc["t"] + 1).alias("t"),
        )

    def finish(acc: Column) -> Column:
        seasons = F.array(*[acc[nm] for nm in names])
        fields = [acc["l"].alias("l"), acc["b"].alias("b"), acc["sse"].alias("sse"), acc["t"].alias("t"),
                  seasons.alias("season")]
        if horizon is not None:
            h = _horizon(horizon)
            ks = F.when(h > 0, F.sequence(F.lit(1), h)).otherwise(F.array().cast("array<int>"))
            fc = F.transform(ks, lambda k: acc["l"] + k * acc["b"] + F.element_at(seasons, (k - 1) % m + 1))
            fields.append(fc.alias("forecast"))
        return F.struct(*fields)

    init = F.struct(
        l0.alias("l"), b0.alias("b"), *[F.element_at(s0, j + 1).alias(names[j]) for j in range(m)],
        F.lit(0.0).alias("sse"), F.lit(0).alias("t"),
    )
    return F.aggregate(ys, init, step, finish)


def with_simple_start(arrays: DataFrame, m: int = PERIOD, ys: str = "ys") -> DataFrame:
    """Add the simple-start states as columns ``_l0, _b0, _s0``.

    Level = mean of the first cycle; trend = (mean of the second cycle -
    level) / m; seasons = first cycle - level.
    """
    y = F.col(ys)
    mean1 = array_sum(F.slice(y, 1, m)) / F.lit(float(m))
    mean2 = array_sum(F.slice(y, m + 1, m)) / F.lit(float(m))
    return (
        arrays.withColumn("_l0", mean1)
        .withColumn("_b0", (mean2 - F.col("_l0")) / F.lit(float(m)))
        .withColumn("_s0", F.transform(F.slice(y, 1, m), lambda x: x - F.col("_l0")))
    )


def _too_short(n: Column, m: int) -> Column:
    return n < 2 * m


def _status(short: Column) -> Column:
    return F.when(short, F.lit("too_short")).otherwise(F.lit("ok")).alias("status")


def fit_given(arrays: DataFrame, keys: list[str], a=0.5, c=0.1, g=0.2, m: int = PERIOD,
              horizon: Column | int | None = None) -> DataFrame:
    """Fit with given parameters and the simple start; one row per series.

    Adds ``status`` (``ok``, or ``too_short`` under two cycles, with NULL
    results), ``level``, ``trend``, ``season`` (next ``m`` days), ``sse`` and
    the fold ``_state``, which carries the forecasts when ``horizon`` is given.
    """
    short = _too_short(F.col("n"), m)
    st = fold(F.col("ys"), F.col("_l0"), F.col("_b0"), F.col("_s0"), a, c, g, m, horizon)
    out = with_simple_start(arrays, m).withColumn("_state", F.when(~short, st))
    s = F.col("_state")
    return out.select(
        *keys, "first", "n", "ys", _status(short),
        s["l"].alias("level"), s["b"].alias("trend"), s["season"].alias("season"), s["sse"].alias("sse"), s.alias("_state"),
    )


def forecast_rows(fitted: DataFrame, keys: list[str]) -> DataFrame:
    """One row per fitted series and forecast day after its last value."""
    last = F.date_add(F.col("first"), F.col("n") - 1)
    # The outer generator keeps Spark from inferring a size filter that would
    # be pushed below the fold and evaluate it twice.
    return (
        fitted.filter(F.col("status") == "ok")
        .select(*keys, last.alias("_last"), F.posexplode_outer("_state.forecast").alias("_k", "forecast"))
        .filter(F.col("_k").isNotNull())
        .select(
            *keys,
            F.date_add("_last", F.col("_k") + 1).alias("date"),
            (F.col("_k") + 1).cast("int").alias("step"),
            "forecast",
        )
    )


def grid_array() -> Column:
    """The search grid as a literal array of ``struct(a, c, g)``."""
    return F.array(*[
        F.struct(F.lit(i / 10).alias("a"), F.lit(j / 10).alias("c"), F.lit(k / 10).alias("g"))
        for i, j, k in GRID_TENTHS
    ])


def fit_grid_fold(arrays: DataFrame, keys: list[str], m: int = PERIOD) -> DataFrame:
    """Grid search as Spark folds: every candidate folded inside one row per series.

    Pure JVM expressions, so it runs wherever Spark does; the higher-order
    lambdas are interpreted, which makes it the slower of the two engines.
    """
    def score(p: Column) -> Column:
        sse = fold(F.col("ys"), F.col("_l0"), F.col("_b0"), F.col("_s0"), p["a"], p["c"], p["g"], m)["sse"]
        return F.struct(
            F.round(sse, 6).alias("rounded"), p["a"].alias("a"), p["c"].alias("c"), p["g"].alias("g"), sse.alias("sse")
        )

    short = _too_short(F.col("n"), m)
    out = with_simple_start(spread(arrays, keys), m).withColumn(
        "_best", F.when(~short, F.array_min(F.transform(grid_array(), score)))
    )
    return out.select(
        *keys, "first", "n", "ys", _status(short),
        F.col("_best.a").alias("alpha"), F.col("_best.c").alias("beta"), F.col("_best.g").alias("gamma"),
        F.col("_best.sse").alias("sse"),
    )


def fit_grid(arrays: DataFrame, keys: list[str], m: int = PERIOD, keep_series: bool = False) -> DataFrame:
    """Grid search over (a, c, g) in tenths on squared one-step error, simple start.

    The winner has the least error rounded to 6 decimals, then the smallest
    a, c and g.  Each series runs all 165 candidates as lanes of one
    vectorised recurrence inside ``mapInPandas`` (the same arithmetic as the
    fold, see :func:`fit_grid_fold`), with series spread over the cores.
    The series values come back only with ``keep_series``.
    """
    import numpy as np
    from pyspark import cloudpickle
    from pyspark.sql import types as T

    from monthend.operators import estimation

    cloudpickle.register_pickle_by_value(estimation)
    base = arrays.select(*keys, "first", "n", "ys")
    dbl = T.DoubleType()
    kept = base.schema.fields if keep_series else [f for f in base.schema.fields if f.name != "ys"]
    schema = T.StructType(
        list(kept)
        + [T.StructField("status", T.StringType())]
        + [T.StructField(c, dbl) for c in ("alpha", "beta", "gamma", "sse")]
    )
    grid = np.array([(i / 10, j / 10, k / 10) for i, j, k in GRID_TENTHS])
    grid_frame = estimation.grid_frame

    def run(batches):
        for pdf in batches:
            out = grid_frame(pdf, grid, m)
            yield out if keep_series else out.drop(columns=["ys"])

    return spread(base, keys).mapInPandas(run, schema)


def refold(params: DataFrame, m: int = PERIOD, horizon: Column | int | None = None) -> DataFrame:
    """Run the fold from estimated parameters and initial states.

    ``params`` holds ``ys, n, status, alpha, beta, gamma, l0, b0, s0`` per
    series; adds ``sse`` and ``_state`` computed exactly as the given fit.
    """
    st = fold(F.col("ys"), F.col("l0"), F.col("b0"), F.col("s0"), F.col("alpha"), F.col("beta"), F.col("gamma"), m, horizon)
    out = params.withColumn("_state", F.when(F.col("status") == "ok", st))
    return out.withColumn("sse", F.col("_state.sse"))


def fit_estimated(arrays: DataFrame, keys: list[str], m: int = PERIOD,
                  horizon: Column | int | None = None) -> DataFrame:
    """Estimate parameters and initial states per series, then refold in Spark.

    The estimation is CPU-bound per series, so the (small) series rows are
    spread over the cores by key before ``mapInPandas``; the
    reported ``sse`` and forecasts come from the same fold as the other fits.
    """
    from pyspark import cloudpickle
    from pyspark.sql import types as T

    from monthend.operators import estimation

    # Ship the estimator's code with the task so executors need no install.
    cloudpickle.register_pickle_by_value(estimation)
    base = arrays.select(*keys, "first", "n", "ys")
    schema = T.StructType(
        list(base.schema.fields)
        + [
            T.StructField("status", T.StringType()),
            T.StructField("alpha", T.DoubleType()),
            T.StructField("beta", T.DoubleType()),
            T.StructField("gamma", T.DoubleType()),
            T.StructField("l0", T.DoubleType()),
            T.StructField("b0", T.DoubleType()),
            T.StructField("s0", T.ArrayType(T.DoubleType())),
        ]
    )
    estimate_frame = estimation.estimate_frame

    def run(batches):
        for pdf in batches:
            yield estimate_frame(pdf, m)

    est = spread(base, keys).mapInPandas(run, schema)
    return refold(est, m, horizon)


def fit_given_batched(arrays: DataFrame, keys: list[str], a=0.5, c=0.1, g=0.2, m: int = PERIOD,
                      horizon: int = 0) -> DataFrame:
    """:func:`fit_given` for many series: one vectorised recurrence per Arrow batch.

    ``arrays`` holds dense series (``ys``) or sparse ones from
    :func:`~monthend.operators.series.sparse_series`, which keeps mostly-empty
    series small on the way to Python.

    Same results as the fold (same arithmetic in the same order), for jobs
    with thousands of series where the per-step interpreted lambdas of the
    fold dominate.  Output has the same columns except the series values
    ``ys``, which are not sent back; ``_state.forecast`` is included.
    """
    from pyspark import cloudpickle
    from pyspark.sql import types as T

    from monthend.operators import estimation

    cloudpickle.register_pickle_by_value(estimation)
    values = ["ys"] if "ys" in arrays.columns else ["_days", "_vals"]
    base = arrays.select(*keys, "first", "n", *values)
    dbl = T.DoubleType()
    schema = T.StructType(
        [f for f in base.schema.fields if f.name not in values]
        + [
            T.StructField("status", T.StringType()),
            T.StructField("level", dbl),
            T.StructField("trend", dbl),
            T.StructField("season", T.ArrayType(dbl)),
            T.StructField("sse", dbl),
            T.StructField("forecast", T.ArrayType(dbl)),
        ]
    )
    fold_frame = estimation.fold_frame
    a, c, g, h = float(a), float(c), float(g), int(horizon)

    def run(batches):
        for pdf in batches:
            yield fold_frame(pdf, a, c, g, m, h)

    out = spread(base, keys).mapInPandas(run, schema)
    return out.withColumn("_state", F.when(F.col("status") == "ok", F.struct(
        F.col("level").alias("l"), F.col("trend").alias("b"), F.col("sse").alias("sse"),
        F.col("n").alias("t"), F.col("season").alias("season"), F.col("forecast").alias("forecast"),
    ))).drop("forecast")
