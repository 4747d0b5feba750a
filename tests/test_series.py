"""Densify, decomposition, Holt-Winters fits and forecasts against known answers
and a brute-force recurrence."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from monthend.operators import holt_winters as hw
from monthend.operators import series as S
from monthend.operators.estimation import estimate
from monthend.plans import forecasting

SEASON = [3, 1, 0, -1, -2, -4, 3]
D0 = dt.date(2024, 1, 1)


def exact_series(n=28):
    return [100 + 2 * t + SEASON[t % 7] for t in range(n)]


def arrays_of(spark, values, key="s"):
    rows = [(key, D0 + dt.timedelta(days=t), float(v)) for t, v in enumerate(values)]
    pts = spark.createDataFrame(rows, "k string, date date, qty double")
    return S.series_arrays(pts, ["k"])


def reference_fit(y, a, c, g, m=7):
    """Plain-Python recurrence with the simple start (test reference)."""
    level = sum(y[:m]) / m
    trend = (sum(y[m:2 * m]) / m - level) / m
    seas = [y[j] - level for j in range(m)]
    sse = 0.0
    for t, v in enumerate(y):
        p = t % m
        err = v - level - trend - seas[p]
        sse += err * err
        new_level = a * (v - seas[p]) + (1 - a) * (level + trend)
        new_trend = c * (new_level - level) + (1 - c) * trend
        seas[p] = g * (v - level - trend) + (1 - g) * seas[p]
        level, trend = new_level, new_trend
    n = len(y)
    ahead = [seas[(n - 1 + k) % m] for k in range(1, m + 1)]
    return level, trend, ahead, sse


def test_densify_fills_gaps_with_zero(spark):
    pts = spark.createDataFrame(
        [("s", dt.date(2024, 1, 1), 1.0), ("s", dt.date(2024, 1, 2), None), ("s", dt.date(2024, 1, 5), 3.0)],
        "k string, date date, qty double",
    )
    got = [r.qty for r in S.densify(pts, ["k"]).orderBy("date").collect()]
    assert got == [1.0, 0.0, 0.0, 0.0, 3.0]
    ext = S.densify(pts, ["k"], end=dt.date(2024, 1, 7))
    assert ext.count() == 7


def test_given_parameters_forecast_fixture(spark):
    fit = hw.fit_given(arrays_of(spark, exact_series()), ["k"], 0.5, 0.1, 0.2, horizon=7)
    fc = [round(r.forecast, 4) for r in hw.forecast_rows(fit, ["k"]).orderBy("step").collect()]
    assert fc == [154.991, 153.6539, 154.336, 155.7798, 157.762, 159.1076, 169.6878]


def test_too_short_series_has_status_and_no_forecast(spark):
    fit = hw.fit_given(arrays_of(spark, exact_series(13)), ["k"], horizon=7)
    row = fit.collect()[0]
    assert row.status == "too_short" and row.level is None and row.sse is None
    assert hw.forecast_rows(fit, ["k"]).count() == 0


def test_estimation_recovers_noise_free_series(spark):
    fit = hw.fit_estimated(arrays_of(spark, exact_series()), ["k"], horizon=7)
    row = fit.collect()[0]
    assert row.sse < 1e-12
    fc = [round(r.forecast, 6) for r in hw.forecast_rows(fit, ["k"]).orderBy("step").collect()]
    assert fc == [159.0, 159.0, 160.0, 161.0, 162.0, 162.0, 171.0]
    assert abs(sum(row.s0)) < 1e-9


def test_decomposition_fixture(spark):
    rows = S.decompose(arrays_of(spark, exact_series()), ["k"], 7).orderBy("date").collect()
    for t, r in enumerate(rows):
        if 3 <= t <= 24:
            assert abs(r.trend - (100 + 2 * t)) < 1e-9
            assert abs(r.residual) < 1e-9
        else:
            assert r.trend is None and r.residual is None
        assert abs(r.seasonal - SEASON[t % 7]) < 1e-9


def test_monthly_decomposition_law(spark, sf001):
    rows = forecasting.decompose_monthly(spark, sf001).filter(F.col("trend").isNotNull()).limit(2000).collect()
    assert rows
    for r in rows:
        assert abs(r.observed - r.trend - r.seasonal - r.residual) < 1e-9


def test_spark_fold_matches_reference_recurrence(spark, sf001):
    arrays = forecasting.history_arrays(spark, sf001)
    fit = hw.fit_given(arrays, forecasting.KEYS, 0.5, 0.1, 0.2).filter(F.col("status") == "ok").collect()
    assert len(fit) > 50
    for r in fit:
        level, trend, ahead, sse = reference_fit(list(r.ys), 0.5, 0.1, 0.2)
        assert abs(r.level - level) <= 1e-9 * max(1, abs(level))
        assert abs(r.trend - trend) <= 1e-9 * max(1, abs(trend))
        assert abs(r.sse - sse) <= 1e-9 * max(1, sse)
        assert np.allclose(r.season, ahead, rtol=1e-9, atol=1e-9)


def test_grid_search_matches_brute_force(spark, sf001):
    arrays = forecasting.history_arrays(spark, sf001)
    fit = hw.fit_grid(arrays, forecasting.KEYS, keep_series=True).filter(F.col("status") == "ok").limit(6).collect()
    for r in fit:
        y = list(r.ys)
        best = min(
            (round(reference_fit(y, i / 10, j / 10, k / 10)[3], 6), i / 10, j / 10, k / 10)
            for i, j, k in hw.GRID_TENTHS
        )
        assert (r.alpha, r.beta, r.gamma) == best[1:]


def test_estimated_fit_is_valid_and_no_worse_than_grid(spark, sf001):
    arrays = forecasting.history_arrays(spark, sf001)
    est = {tuple(r[k] for k in forecasting.KEYS): r for r in hw.fit_estimated(arrays, forecasting.KEYS).collect()}
    grid = hw.fit_grid(arrays, forecasting.KEYS).collect()
    for g in grid:
        e = est[tuple(g[k] for k in forecasting.KEYS)]
        assert e.status == g.status
        if g.status != "ok":
            assert e.alpha is None
            continue
        assert 0 <= e.beta <= e.alpha <= 1 and 0 <= e.gamma <= 1 - e.alpha + 1e-12
        assert e.sse <= g.sse * 1.01 + 1e-9


def sse_from_states(y, a, c, g, level, trend, seas, m=7):
    seas = list(seas)
    sse = 0.0
    for t, v in enumerate(y):
        p = t % m
        err = v - level - trend - seas[p]
        sse += err * err
        new_level = a * (v - seas[p]) + (1 - a) * (level + trend)
        new_trend = c * (new_level - level) + (1 - c) * trend
        seas[p] = g * (v - level - trend) + (1 - g) * seas[p]
        level, trend = new_level, new_trend
    return sse


def test_estimator_beats_grid_with_simple_start():
    rng = np.random.default_rng(7)
    y = [v + rng.normal(0, 2) for v in exact_series(60)]
    fit = estimate(np.array(y))
    assert 0 <= fit["beta"] <= fit["alpha"] <= 1 and 0 <= fit["gamma"] <= 1 - fit["alpha"] + 1e-12
    sse = sse_from_states(y, fit["alpha"], fit["beta"], fit["gamma"], fit["l0"], fit["b0"], fit["s0"])
    grid_best = min(reference_fit(y, i / 10, j / 10, k / 10)[3] for i, j, k in hw.GRID_TENTHS)
    assert sse <= grid_best * 1.01


def test_backtest_actuals_null_past_series_end(spark, sf001):
    rows = forecasting.backtest_holdout_given(spark, sf001)
    assert rows.filter(F.col("actual").isNotNull()).count() > 0
    assert rows.filter(F.col("actual").isNull() & F.col("error").isNotNull()).count() == 0
    per_series = rows.groupBy(*forecasting.KEYS).count().collect()
    assert all(r["count"] == forecasting.HOLDOUT_DAYS for r in per_series)


def test_month_end_forecast_horizon(spark, sf001):
    rows = forecasting.month_end_forecast_given(spark, sf001, as_of="2024-12-21")
    dates = {r.date for r in rows.select("date").distinct().collect()}
    assert dates == {dt.date(2024, 12, d) for d in range(21, 32)}
    assert forecasting.month_end_forecast_given(spark, sf001, as_of="2024-12-01").count() == 0


def test_timeline_dates_do_not_overlap(spark, sf001):
    t = forecasting.forecast_timeline(spark, sf001)
    dup = t.groupBy(*forecasting.KEYS, "date").count().filter(F.col("count") > 1).count()
    assert dup == 0


def test_batched_fold_equals_spark_fold(spark, sf001):
    arrays = forecasting.history_arrays(spark, sf001)
    keys = forecasting.KEYS
    a = {tuple(r[k] for k in keys): r for r in hw.fit_given(arrays, keys, horizon=9).collect()}
    b = {tuple(r[k] for k in keys): r for r in hw.fit_given_batched(arrays, keys, horizon=9).collect()}
    assert a.keys() == b.keys()
    for k, r in a.items():
        s = b[k]
        assert r.status == s.status
        if r.status == "ok":
            assert r.sse == s.sse and r.level == s.level and list(r.season) == list(s.season)
            assert list(r._state.forecast) == list(s._state.forecast)


def test_grid_engines_agree(spark, sf001):
    arrays = forecasting.history_arrays(spark, sf001)
    keys = forecasting.KEYS
    a = {tuple(r[k] for k in keys): r for r in hw.fit_grid(arrays, keys).collect()}
    b = {tuple(r[k] for k in keys): r for r in hw.fit_grid_fold(arrays, keys).collect()}
    assert a.keys() == b.keys()
    for k, r in a.items():
        s = b[k]
        assert (r.status, r.alpha, r.beta, r.gamma) == (s.status, s.alpha, s.beta, s.gamma)
        assert r.sse == s.sse


def test_sparse_series_fold_equals_dense(spark, sf001):
    points = S.history_points(spark.read.parquet(f"{sf001}/series_history.parquet"))
    keys = forecasting.KEYS
    dense = hw.fit_given_batched(S.series_arrays(points, keys), keys, horizon=5)
    sparse = hw.fit_given_batched(S.sparse_series(points, keys), keys, horizon=5)
    a = {tuple(r[k] for k in keys): (r.status, r.sse, r._state) for r in dense.collect()}
    b = {tuple(r[k] for k in keys): (r.status, r.sse, r._state) for r in sparse.collect()}
    assert a == b


def test_last_observation_anchor_stops_stale_series_short(spark, sf001):
    ref = forecasting.month_end_forecast_given(spark, sf001, as_of="2024-12-21")
    last = forecasting.month_end_forecast_given(spark, sf001, as_of="2024-12-21", anchor="last_observation")
    assert ref.count() == last.count()
    assert last.agg(F.min("date")).collect()[0][0] <= ref.agg(F.min("date")).collect()[0][0]


def test_rolling_backtest_equals_separate_holdouts(spark, sf001):
    got = forecasting.rolling_origin_backtest(spark, sf001, first="2024-03-04", last="2024-03-18")
    keys = forecasting.KEYS
    for cutoff in (dt.date(2024, 3, 4), dt.date(2024, 3, 11), dt.date(2024, 3, 18)):
        one = forecasting.error_summary(
            forecasting.holdout(forecasting.history_arrays(spark, sf001), keys, F.lit(cutoff), 7, 0.5, 0.1, 0.2), keys
        ).drop("bias")
        part = got.filter(F.col("cutoff") == F.lit(cutoff)).drop("cutoff")
        a = sorted((tuple(str(r[k]) for k in keys), r.points, round(r.mae, 9), round(r.rmse, 9)) for r in part.collect())
        b = sorted((tuple(str(r[k]) for k in keys), r.points, round(r.mae, 9), round(r.rmse, 9)) for r in one.collect())
        assert a == b and a


def test_estimated_month_end_forecasts_follow_reported_states(spark, sf001):
    arrays = forecasting.month_end_arrays(spark, sf001, "2024-12-21")
    fit = hw.fit_estimated(arrays, forecasting.KEYS, horizon=11).filter(F.col("status") == "ok").collect()
    assert fit
    for r in fit:
        level, trend, seas = r.l0, r.b0, list(r.s0)
        for t, v in enumerate(r.ys):
            p = t % 7
            new_level = r.alpha * (v - seas[p]) + (1 - r.alpha) * (level + trend)
            new_trend = r.beta * (new_level - level) + (1 - r.beta) * trend
            seas[p] = r.gamma * (v - level - trend) + (1 - r.gamma) * seas[p]
            level, trend = new_level, new_trend
        want = [level + k * trend + seas[(r.n - 1 + k) % 7] for k in range(1, 12)]
        assert np.allclose(list(r._state.forecast), want, rtol=1e-6, atol=1e-9)
        assert 0 <= r.beta <= r.alpha <= 1 and 0 <= r.gamma <= 1 - r.alpha + 1e-12
