"""Closing projections on steady made-up sales, where every forecast is known."""

import datetime as dt
from itertools import count

import pytest
from pyspark.sql import functions as F

from monthend.plans import closing
from tests.sales_tables import days, record, write_tables

D = dt.date
JUNE, AUGUST = D(2023, 6, 1), D(2023, 8, 1)


@pytest.fixture(scope="module")
def steady(spark):
    """RNN sells 10 a day, 6 of it in NORTE and 4 in LESTE, and nets 8 a day; RSE sells for three days only."""
    i = count()
    rows = [
        record(next(i), d, q, indicator, territory)
        for d in days(JUNE, D(2023, 8, 31)) for q, indicator, territory in ((6.0, "VL", "NORTE"), (4.0, "vl ", "leste"), (8.0, "VLL", "NORTE"))
    ]
    rows += [record(next(i), d, 5.0, "VL", "SUL") for d in days(D(2023, 8, 1), D(2023, 8, 3))]
    rows += [record(next(i), AUGUST, 99.0, detail="UPGRADE"), record(next(i), AUGUST, 99.0, channel="unknown")]
    return write_tables(spark, rows)


def test_month_closing_projection(spark, steady):
    rows = {r.management: r for r in closing.month_closing_projection(spark, steady, "2023-08-11").collect()}
    assert set(rows) == {"RNN", "RSE"}
    r = rows["RNN"]
    assert (r.month, r.status) == ("202308", "ok")
    # Ten days sold, 21 to come.
    assert [r.vl_actual, r.vl_forecast, r.vl_closing] == pytest.approx([100, 210, 310])
    assert [r.vll_actual, r.vll_forecast, r.vll_closing] == pytest.approx([80, 168, 248])
    # The reported fit gives the forecasts.
    level, trend, season = r.l0, r.b0, list(r.s0)
    for t in range(len(days(JUNE, D(2023, 8, 10)))):
        error = 10 - level - trend - season[t % 7]
        season[t % 7] += r.gamma * error
        level, trend = level + trend + r.alpha * error, trend + r.alpha * r.beta * error
    n = len(days(JUNE, D(2023, 8, 10)))
    assert sum(level + k * trend + season[(n + k - 1) % 7] for k in range(1, 22)) == pytest.approx(r.vl_forecast)
    short = rows["RSE"]
    assert (short.status, short.vl_actual, short.vl_forecast, short.vl_closing, short.vll_closing) == ("too_short", 15, None, None, None)


def test_no_day_left_and_no_ratio(spark, steady):
    last = {r.management: r for r in closing.month_closing_projection(spark, steady, "2023-09-01").collect()}
    assert last["RNN"].vl_forecast == last["RNN"].vll_forecast == 0 and last["RNN"].vl_closing == 310
    assert last["RSE"].vl_closing == 15
    other = closing.month_closing_projection(spark, steady, "2023-08-11", base_month="202201").filter("management = 'RNN'").first()
    assert other.vl_closing == pytest.approx(310) and other.vll_forecast is None and other.vll_closing is None


def test_branches_add_up_to_the_closing_projection(spark, steady):
    rows = {(r.indicator, r.branch): r for r in closing.branch_closing_projection(spark, steady, "2023-08-11").collect()}
    assert set(rows) == {(i, b) for i in ("VL", "VLL") for b in ("NORTE", "LESTE", "SUL")}
    assert [rows["VL", "NORTE"].qty_actual, rows["VL", "NORTE"].qty_forecast] == pytest.approx([60, 126])
    assert [rows["VLL", "LESTE"].qty_actual, rows["VLL", "LESTE"].qty_forecast] == pytest.approx([0, 168 * 0.4])
    assert rows["VL", "SUL"].qty == 15  # no forecast adds nothing
    assert sum(r.qty for (i, _), r in rows.items() if i == "VL") == pytest.approx(310 + 15)


def test_forecast_without_sales_goes_to_the_unknown_branch(spark):
    i = count()
    rows = [record(next(i), d, q, territory="NORTE") for d in days(JUNE, D(2023, 7, 10)) for q in (5.0, -5.0)]
    rows += [record(next(i), d, 1.0 if d.day % 2 else -1.0, territory="LESTE") for d in days(D(2023, 6, 1), D(2023, 6, 30))]
    folder = write_tables(spark, rows)
    total = closing.month_closing_projection(spark, folder, "2023-07-11").first()
    found = {r.branch: r for r in closing.branch_closing_projection(spark, folder, "2023-07-11").filter("indicator = 'VL'").collect()}
    assert set(found) == {"NORTE", "LESTE", None}
    assert found[None].qty_forecast == pytest.approx(total.vl_forecast) and found["NORTE"].qty == found["LESTE"].qty == 0


@pytest.fixture(scope="module")
def late(spark):
    """Ten a day; one record of 7 for August 5 arrives on August 20, one of 3 only in October."""
    rows = [record(i, d, 10.0) for i, d in enumerate(days(JUNE, D(2023, 8, 31)))]
    rows.append(record(1000, D(2023, 8, 5), 7.0, loaded=dt.datetime(2023, 8, 20, 23, 59)))
    rows.append(record(1001, D(2023, 8, 6), 3.0, loaded=dt.datetime(2023, 10, 1)))
    return write_tables(spark, rows)


def test_track_record_sees_only_what_was_loaded(spark, late):
    rows = {r.as_of: r for r in closing.closing_projection_track_record(spark, late, "202308").collect()}
    assert sorted(rows) == days(D(2023, 8, 2), D(2023, 9, 1))
    assert {r.vl_final for r in rows.values()} == {320}
    assert [rows[D(2023, 8, d)].vl_actual for d in (2, 19, 20, 21)] == [10, 180, 197, 207]
    assert rows[D(2023, 8, 19)].vl_closing == pytest.approx(310) and rows[D(2023, 8, 19)].diff == pytest.approx(-10)
    assert (rows[D(2023, 8, 31)].days_left, rows[D(2023, 9, 1)].days_left, rows[D(2023, 9, 1)].diff) == (1, 0, -3)


def test_each_run_equals_the_projection_of_its_day(spark, late):
    """The replay of one day is the closing projection over the records loaded by then."""
    folder = late
    as_of = "2023-08-21"
    replayed = closing.closing_projection_track_record(spark, folder, "202308").filter(F.col("as_of") == as_of).first()
    loaded = spark.read.parquet(f"{folder}/sales_records.parquet").filter("loaded_at < '2023-08-22'")
    alone = closing.month_closing_projection(spark, write_tables(spark, [tuple(r) for r in loaded.collect()]), as_of).first()
    for c in ("status", "vl_actual", "vl_forecast", "vl_closing", "alpha", "beta", "gamma", "l0", "b0"):
        assert replayed[c] == (pytest.approx(alone[c]) if isinstance(alone[c], float) else alone[c]), c


def test_changes_add_up(spark, late):
    rows = {r.as_of: r for r in closing.closing_projection_changes(spark, late, "202308").collect()}
    assert rows[D(2023, 8, 2)].change is None and rows[D(2023, 8, 2)].outlook is None
    for r in rows.values():
        if r.change is not None:
            assert r.restated + r.newest_day + r.outlook == pytest.approx(r.change, abs=1e-6)
    assert rows[D(2023, 8, 20)].restated == 7 and rows[D(2023, 8, 19)].restated == 0
    assert rows[D(2023, 8, 10)].newest_day == pytest.approx(0, abs=1e-6) and rows[D(2023, 9, 1)].outlook == 0


def test_history_build_joins_booking_months_and_replaces_the_table(spark):
    day = D(2023, 7, 31)
    rows = [record(1, day, 2.0), record(2, day, 3.0, month="202308"), record(3, day, None), record(4, D(2023, 5, 31), 9.0),
            record(5, D(2023, 8, 2), 9.0), record(6, day, 4.0, "GROSS"), record(7, day, None, "VLL")]
    folder = write_tables(spark, rows)
    out = folder + "/out"
    first = closing.series_history_build(spark, folder, as_of="2023-08-01", out=out)
    assert sorted(tuple(r) for r in first.collect()) == [
        (day, "VL", "FIBRA", "VAREJO", "RNN", 5.0), (day, "VLL", "FIBRA", "VAREJO", "RNN", None)]
    assert closing.series_history_build(spark, folder, as_of="2023-08-03", out=out).count() == 3
