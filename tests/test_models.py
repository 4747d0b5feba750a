"""Saved models: going on from day to day equals one run over everything."""

import datetime as dt

import pytest

from monthend.operators import holt_winters as hw
from monthend.operators import series as S
from monthend.plans import closing, models
from tests.conftest import normalise, tmp_folder
from tests.sales_tables import days, record, write_tables

D = dt.date


@pytest.fixture(scope="module")
def sales(spark):
    """Two series; some records are late, two come before their day, one extends a series backwards, one has no management."""
    rows = [record(i, d, float(10 + d.day % 7)) for i, d in enumerate(days(D(2024, 1, 1), D(2024, 2, 10)))]
    rows += [record(100 + i, d, 3.0, territory="SUL") for i, d in enumerate(days(D(2024, 1, 25), D(2024, 2, 10)))]
    rows += [
        record(200, D(2024, 1, 15), 5.0, loaded=dt.datetime(2024, 2, 7, 9)),
        record(201, D(2024, 1, 20), 2.0, territory="SUL", loaded=dt.datetime(2024, 2, 8, 23, 59)),
        record(202, D(2024, 2, 8), 4.0, loaded=dt.datetime(2024, 2, 5)),
        record(203, D(2024, 2, 6), None, channel="unknown"),
        record(204, D(2024, 1, 10), 50.0, loaded=dt.datetime(2024, 3, 1)),
        record(205, D(2024, 2, 9), 6.0, loaded=dt.datetime(2024, 2, 6), product="NOVA FIBRA"),
    ]
    return write_tables(spark, rows)


def rows_of(df):
    return normalise([tuple(r) for r in df.collect()])


def test_daily_runs_equal_a_first_run(spark, sales):
    out = tmp_folder()
    for day in range(5, 11):
        table = models.saved_models_daily_update(spark, sales, f"2024-02-{day:02d}", out=out)
    assert rows_of(table) == rows_of(models.saved_models_daily_update(spark, sales, "2024-02-10"))
    again = models.saved_models_daily_update(spark, sales, "2024-02-10", out=out)
    assert rows_of(again) == rows_of(table)
    with pytest.raises(ValueError, match="already hold"):
        models.saved_models_daily_update(spark, sales, "2024-02-09", out=out)


def test_models_equal_a_full_fit(spark, sales):
    found = models.saved_models_daily_update(spark, sales, "2024-02-10")
    seen = closing.sales_of(spark, sales).filter("loaded_at < '2024-02-11'")
    history = closing.daily_history(seen, "2023-06-01", D(2024, 2, 9))
    keys = ["indicator", "product", "unit", "management"]
    fit = hw.fit_given(S.series_arrays(history, keys, D(2024, 2, 9)), keys)
    want = fit.selectExpr(*keys, "date_add(first, n - 1)", "n", "status", "level", "trend", "season")
    assert rows_of(found) == rows_of(want)
    assert {(r.product, r.management): r.n for r in found.collect()} == {
        ("FIBRA", "RNN"): 40, ("FIBRA", "RSE"): 21, ("FIBRA", None): 4, ("NOVA FIBRA", "RNN"): 1}
