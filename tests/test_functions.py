"""Column functions on small built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from monthend.functions import format_si, format_thousands, management_rule, parse_day, week_bucket
from monthend.operators import aggregates as agg
from monthend.operators.quality import run_calendar
from monthend.sources import parse_gross_lines


def test_parse_day_lenient(spark):
    texts = ["5/8/2023", "05-08-2023", "31/02/2023", " 05/08/2023", "2023-08-05", "", None, "5/8-2023", "05/08/2023 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", parse_day("t").alias("d")).collect())
    assert got["5/8/2023"] == dt.date(2023, 8, 5)
    assert got["05-08-2023"] == dt.date(2023, 8, 5)
    for bad in ["31/02/2023", " 05/08/2023", "2023-08-05", "", "5/8-2023", "05/08/2023 "]:
        assert got[bad] is None


def test_week_bucket(spark):
    df = spark.createDataFrame([(dt.date(2023, 8, d),) for d in (7, 8, 28, 29)] + [(None,)], "d date")
    assert [r[0] for r in df.select(week_bucket("d")).collect()] == ["S1", "S2", "S4", "S5", "S5"]


def test_run_calendar_edges(spark):
    days = spark.createDataFrame([(dt.date(2024, 2, 11),), (dt.date(2024, 3, 1),), (dt.date(2024, 3, 2),)], "date date")
    rows = {r.as_of: r for r in run_calendar(days).collect()}
    assert rows[dt.date(2024, 2, 11)].days_left == 19
    assert rows[dt.date(2024, 3, 1)].days_left == 0
    assert rows[dt.date(2024, 3, 1)].month_key == "202403"
    assert rows[dt.date(2024, 3, 1)].prev_month_key == "202402"
    assert rows[dt.date(2024, 3, 2)].days_left == 30
    assert rows[dt.date(2024, 3, 2)].run_key == "20240302"


def test_format_thousands(spark):
    xs = [1.5, 2.5, 1234566.5, -0.4, -1234.5, 0.0, 999.5]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(format_thousands("x")).collect()]
    assert got == ["2", "2", "1.234.566", "0", "-1.234", "0", "1.000"]


def test_format_si(spark):
    cases = {12345.0: "12k", 1000.0: "1.0k", 5.0: "5.0", 50.0: "50", 0.0: "0.0", -12345.0: "-12k",
             999.6: "1.0k", 123.0: "120", 1500000.0: "1.5M", 0.5: "500m", 125.0: "130", 99.4: "99"}
    df = spark.createDataFrame([(x,) for x in cases], "x double")
    got = dict(df.select("x", format_si("x")).collect())
    assert got == cases


def test_management_rule(spark):
    rows = [("GESTAO NACIONAL", "TLV ATIVO", "RSE"), ("GESTAO NACIONAL", "WEB", "RSE"),
            ("GESTAO NACIONAL", "CORPORATIVO", "RSE"), ("GESTAO REGIONAL", "LOJA", "RCS"), (None, None, "RSE")]
    df = spark.createDataFrame(rows, "mt string, fc string, rc string")
    got = [r[0] for r in df.select(management_rule("mt", "fc", "rc")).collect()]
    assert got == ["TLV", "WEB", "GESTAO NACIONAL", "RCS", None]


def test_gross_line_parsing(spark):
    lines = [
        (1, "202308", "type;market;state;produced;projected"),
        (2, "202308", '"a;b";VAREJO;SP;1.234,5;n/d'),
        (3, "202308", "INSTALACAO;EMPRESARIAL;RJ;;12,25"),
        (4, "202308", "only;four;fields;1"),
        (5, "202308", ";;;1,0;2"),
    ]
    df = spark.createDataFrame(lines, "line_no long, file_month string, line string")
    got = {r.line_no: r for r in parse_gross_lines(df).collect()}
    assert set(got) == {2, 3, 4, 5}
    assert (got[2].type, got[2].market, got[2].produced, got[2].projected) == ("a;b", "VAREJO", 1234.5, None)
    assert (got[3].produced, got[3].projected) == (None, 12.25)
    assert all(getattr(got[4], c) is None for c in ("type", "market", "state", "produced", "projected"))
    assert (got[5].type, got[5].market, got[5].produced, got[5].projected) == ("", "", 1.0, 2.0)


def test_deflator_ratio_cases(spark):
    # Three made-up groups: both indicators, only VL, only VLL.
    fact = spark.createDataFrame(
        [
            ("01/08/2023", "202308", 100.0, "VL", "NOVOS CLIENTES", "FIBRA", "VAREJO", "T1", "C1"),
            ("01/08/2023", "202308", 80.0, "vll ", "NOVOS CLIENTES", "FIBRA", "VAREJO", "T1", "C1"),
            ("02/08/2023", "202308", 50.0, "VL", "MIG AQUISICAO", "FIBRA", "EMPRESARIAL", "T1", "C1"),
            ("03/08/2023", "202308", 5.0, "VLL", "MIG AQUISICAO", "NOVA FIBRA", "VAREJO", "T1", "C1"),
            ("03/08/2023", "202308", 7.0, "VLL", "UPGRADE", "NOVA FIBRA", "VAREJO", "T1", "C1"),
        ],
        "date_text string, month string, qty double, indicator string, detail string, product string, "
        "unit string, territory string, channel string",
    )
    cm = spark.createDataFrame([("C1", "GESTAO REGIONAL", "LOJA")], "raw_channel string, management_type string, final_channel string")
    rm = spark.createDataFrame([("T1", "RSE")], "territory string, region_code string")
    got = {(r.product, r.unit): r for r in agg.deflator(fact, cm, rm, ["202308"]).collect()}
    assert abs(got[("FIBRA", "VAREJO")].pct - (-0.2)) < 1e-12
    assert got[("FIBRA", "EMPRESARIAL")].pct == -1.0
    assert got[("NOVA FIBRA", "VAREJO")].pct is None
    assert got[("NOVA FIBRA", "VAREJO")].qty_vll == 5.0
    assert {r.management for r in got.values()} == {"RSE"}


def test_profile_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = {r.column: (r.type, r.nulls, r.non_nulls) for r in agg.profile(df).collect()}
    assert got == {"x": ("double", 2, 1), "s": ("string", 1, 2)}
    assert [r.column for r in agg.profile(df).collect()] == ["x", "s"]


def test_top_cities_ties_by_name(spark):
    rows = [("VL", "T", "b", 5.0), ("VL", "T", "a", 5.0), ("VL", "T", "c", 9.0), ("VL", "T", None, 99.0),
            ("VL", "T", "d ", 1.0), ("VL", "T", "D", 1.0), ("VL", "T", "e", 0.5), ("VL", "T", "f", 0.1)]
    df = spark.createDataFrame(rows, "indicator string, territory string, city string, qty double")
    got = [(r.rank, r.city, r.qty) for r in agg.top_cities(df).orderBy("rank").collect()]
    assert got == [(1, "C", 9.0), (2, "A", 5.0), (3, "B", 5.0), (4, "D", 2.0), (5, "E", 0.5)]


def test_broadcast_lookups_in_plan(spark, sf001):
    from monthend.plans import sales

    plan = sales.daily_actuals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    scan = sales.daily_actuals(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(month), EqualTo(month,202308)" in scan
