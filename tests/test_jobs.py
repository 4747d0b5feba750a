"""Publishing jobs, read back and compared with values worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from monthend.operators import aggregates as agg
from monthend.plans import forecasting, runs, sales
from monthend.sources import read_csv_export, read_sales_records
from tests.conftest import tmp_folder
from tests.sales_tables import days, record, write_tables

D = dt.date
RUN = "2023-08-21"


@pytest.fixture(scope="module")
def tables(spark):
    """Steady sales of 10 and net sales of 8 a day in one series, and small upstream projections and gross lines."""
    july_on = days(D(2023, 6, 1), D(2023, 8, 31))
    rows = [record(2 * i, d, 10.0) for i, d in enumerate(july_on)] + [record(2 * i + 1, d, 8.0, "VLL") for i, d in enumerate(july_on)]
    folder = write_tables(spark, rows)
    history = [(d.strftime("%d/%m/%Y"), 10.0, "VL", "FIBRA", "VAREJO", "RNN") for d in july_on]
    spark.createDataFrame(history, "date_text string, qty double, indicator string, product string, unit string, management string").write.parquet(f"{folder}/series_history.parquet")
    at = dt.datetime(2023, 8, 20)
    branches = [("202308", "FIBRA", "VL", "NOVOS CLIENTES", "VAREJO", b, q, at) for b, q in (("NORTE", 6.0), ("NORTE", 1.0), ("SUL", 4.0))]
    branches += [("202308", "FIBRA", "VLL", "NOVOS CLIENTES", "VAREJO", "SUL", 3.0, at), ("202308", "FIBRA", "VL", "MIG BASE", "VAREJO", "SUL", 99.0, at)]
    spark.createDataFrame(branches, "month string, product string, indicator string, detail string, unit string, territory string, qty double, updated_at timestamp_ntz").write.parquet(f"{folder}/branch_projection.parquet")
    daily = [(D(2023, 8, 1), "VL", "FIBRA", "VAREJO", "RNN", 2.0), (D(2023, 8, 2), "VL", "FIBRA", "VAREJO", "RNN", 5.0)]
    spark.createDataFrame(daily, "date date, indicator string, product string, unit string, management string, qty_final double").write.parquet(f"{folder}/daily_projection.parquet")
    lines = ["type;market;state;produced;projected", "INSTALACAO;VAREJO;SP;1,5;2,5", "INSTALACAO;EMPRESARIAL;RJ;1;4", "MIGRACAO;VAREJO;SP;3;5,5"]
    spark.createDataFrame([(i, "202308", x) for i, x in enumerate(lines)], "line_no long, file_month string, line string").write.parquet(f"{folder}/gross_lines.parquet")
    return folder


def report(spark, out, name, run_date=RUN):
    return spark.read.parquet(f"{out}/{name}").filter(F.col("run_date") == run_date)


def test_daily_projection_run(spark, tables):
    out = tmp_folder()
    rows = runs.daily_projection_run(spark, tables, as_of=RUN, out=out).collect()
    assert sorted((r.date, r.kind) for r in rows) == [(d, "actual" if d.day <= 20 else "forecast") for d in days(D(2023, 8, 1), D(2023, 8, 31))]
    assert [r.qty for r in rows] == pytest.approx([10] * 31) and [r.qty_vll for r in rows] == pytest.approx([8] * 31)
    assert report(spark, f"{out}/reports", "branch_detail").agg(F.sum("qty")).first()[0] == 14
    assert runs.daily_projection_run(spark, tables, as_of=RUN, out=out).count() == 31


def test_projection_report_publishes_equal_long_and_wide_pivots(spark, tables):
    out = tmp_folder()
    index = {r.table: r.rows for r in runs.projection_report(spark, tables, "202308", RUN, out).collect()}
    assert index == {"branch_detail": 3, "branch_pivot": 9, "daily_detail": 2, "daily_pivot": 64, "branch_pivot_wide": 3, "daily_pivot_wide": 2}
    wide = {r.branch: (r["VL / FIBRA"], r["VLL / FIBRA"], r.TOTAL) for r in report(spark, out, "branch_pivot_wide").collect()}
    assert wide == {"NORTE": (7, 0, 7), "SUL": (4, 3, 7), "TOTAL": (11, 3, 14)}
    daily = report(spark, out, "daily_pivot_wide").filter("not is_total_row").first()
    assert [daily["2023-08-01"], daily["2023-08-02"], daily["2023-08-31"], daily.TOTAL] == [2, 5, 0, 7]
    alone = runs.projection_report_wide(spark, tables, "202308", RUN)
    assert alone.columns == ["branch", "is_total_row", "VL / FIBRA", "VLL / FIBRA", "TOTAL"]
    assert {r.branch: (r["VL / FIBRA"], r["VLL / FIBRA"], r.TOTAL) for r in alone.collect()} == wide


def test_model_study_publishes_profile_and_study(spark, tables):
    out = tmp_folder()
    study = {r.date: r for r in runs.model_study(spark, tables, run_date=RUN, out=out).collect()}
    assert sorted(study) == days(D(2023, 6, 1), D(2023, 9, 7))
    assert [study[D(2023, 8, 5)][c] for c in ("observed", "trend_7", "seasonal_7", "holdout_forecast")] == pytest.approx([8, 8, 0, 8])
    assert study[D(2023, 9, 7)].refit_forecast == pytest.approx(8) and study[D(2023, 9, 7)].observed is None
    profile = {r.column: (r.type, r.nulls, r.non_nulls) for r in report(spark, out, "profile").collect()}
    assert profile["date"] == ("date", 0, 184) and profile["qty"] == ("double", 0, 184) and len(profile) == 8


def test_gross_statement(spark, tables):
    out = tmp_folder()
    index = {r.table: r.rows for r in runs.gross_statement(spark, tables, "202308", RUN, out).collect()}
    assert index == {"installation": 9, "migration": 2}
    assert {r.market: (r.produced, r.projected) for r in report(spark, f"{out}/reports", "migration").collect()} == {"VAREJO": (3, 5.5), "MIGRACAO": (3, 5.5)}
    pivot = {(r.state, r.market): r.projected for r in report(spark, f"{out}/reports", "installation").collect()}
    assert pivot["SP", "VAREJO"] == 2.5 and pivot["INSTALACAO", "INSTALACAO"] == 6.5
    assert report(spark, out, "snapshot").count() == 4


def test_forecasts_are_appended_to_the_export_of_the_actuals(spark, tables):
    out = tmp_folder()
    runs.month_to_date_actuals_refresh(spark, tables, RUN, out)
    runs.month_end_forecast_append(spark, tables, RUN, out)
    schema = "date date, indicator string, product string, unit string, management string, qty double, kind string"
    rows = read_csv_export(spark, f"{out}/export/tendencia_20230821", schema).collect()
    assert sorted((r.date, r.kind) for r in rows) == [(d, "actual" if d.day <= 20 else "forecast") for d in days(D(2023, 8, 1), D(2023, 8, 31))]
    assert [r.qty for r in rows] == pytest.approx([10] * 31)


def test_estimated_backtest_and_reports(spark, tables):
    rows = forecasting.backtest_holdout_estimated(spark, tables, "2023-08-01", 31).collect()
    assert len(rows) == 31 and [r.error for r in rows] == pytest.approx([0] * 31, abs=1e-6)
    accuracy = forecasting.forecast_accuracy_by_management(spark, tables).first()
    assert (accuracy.management, accuracy.series, accuracy.points) == ("RNN", 1, 31) and accuracy.wape == pytest.approx(0, abs=1e-6)
    net = forecasting.net_projection_report(spark, tables, RUN).collect()
    assert len(net) == 31 and [r.qty_vll for r in net] == pytest.approx([8] * 31)


def test_restated_actuals(spark):
    day, old, new = D(2024, 5, 10), dt.datetime(2024, 5, 11), dt.datetime(2024, 6, 1)
    rows = [record(1, day, 2.0, loaded=old), record(2, day, 3.0, loaded=new), record(3, D(2024, 5, 11), 4.0, loaded=old),
            record(4, D(2024, 5, 12), None, loaded=new), record(5, D(2024, 5, 13), 9.0, loaded=dt.datetime(2024, 7, 1))]
    folder = write_tables(spark, rows)
    found = {r.date.day: (r.qty_before, r.qty_after, r.change) for r in sales.actuals_restatement(spark, folder).collect()}
    assert found == {10: (2, 5, 3), 12: (None, None, 0)}
    # What isn't returned is the same at both times.
    fact = read_sales_records(spark, folder)
    lookups = [spark.read.parquet(f"{folder}/{t}_map.parquet") for t in ("channel", "region")]
    before, after = (agg.daily_actuals(fact.filter(f"loaded_at < '{t}'"), *lookups, None) for t in ("2024-06-01", "2024-07-01"))
    assert {r.date.day for r in after.exceptAll(before).collect()} == {10, 12}


def test_base_month_check(spark):
    rows = [record(1, D(2023, 8, 1), 10.0, product=None), record(2, D(2023, 8, 2), 8.0, "VLL", product=None),
            record(3, D(2023, 9, 3), 20.0, product=None), record(4, D(2023, 9, 3), 15.0, "VLL", product=None),
            record(5, D(2023, 9, 20), 7.0, product=None), record(6, D(2023, 9, 20), 7.0)]
    found = {(r.month, r.product): tuple(r)[4:] for r in sales.deflator_base_check(spark, write_tables(spark, rows)).collect()}
    assert found["202308", None] == pytest.approx((10, 8, 8, 1, 0))
    assert found["202309", None] == pytest.approx((20, 15, 16, 16 / 15, 7))
    assert found["202309", "FIBRA"] == (None, None, None, None, 7)


def test_projection_coverage(spark):
    day = D(2023, 8, 1)
    rows = [record(1, day, 10.0), record(1, day, 10.0), record(2, day, 5.0, detail="UPGRADE"), record(3, day, 3.0, channel="unknown"),
            record(4, day, 2.0, product="OUTRO"), record(5, day, None)]
    rows.append((6, "31/02/2023", *record(6, day, 1.0)[2:]))
    folder = write_tables(spark, rows)
    r = sales.projection_coverage(spark, folder).first().asDict()
    assert r == {"month": "202308", "indicator": "VL", "sold": 21, "reloaded": 10, "lookup_repeats": 0, "other_detail": 5,
                 "no_day": 1, "no_management": 3, "other_series": 2, "projected": 20}
