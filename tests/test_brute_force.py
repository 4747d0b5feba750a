"""Queries without reference SQL, checked against plain-Python brute force."""

import csv
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from monthend.plans import gross, sales


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _number(text):
    if re.fullmatch(r"-?[0-9]+(\.[0-9]{3})*(,[0-9]+)?", text) or re.fullmatch(r"-?[0-9]+(,[0-9]+)?", text):
        return float(text.replace(".", "").replace(",", "."))
    return None


def brute_parse(folder):
    out = {}
    for r in pq.read_table(f"{folder}/gross_lines.parquet").to_pylist():
        if r["line"] == "type;market;state;produced;projected":
            continue
        fields = next(csv.reader([r["line"]], delimiter=";", quotechar='"'))
        if len(fields) != 5:
            out[r["line_no"]] = (r["file_month"], None, None, None, None, None)
        else:
            out[r["line_no"]] = (r["file_month"], fields[0], fields[1], fields[2], _number(fields[3]), _number(fields[4]))
    return out


def test_gross_lines_parse_matches_csv_module(spark, folder):
    want = brute_parse(folder)
    got = {r.line_no: (r.file_month, r.type, r.market, r.state, r.produced, r.projected)
           for r in gross.gross_lines_parse(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert g[:4] == w[:4], (k, g, w)
        for a, b in zip(g[4:], w[4:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_installation_and_migration_match_brute_force(spark, folder):
    rows = [v for v in brute_parse(folder).values() if v[0] == gross.GROSS_MONTH]
    inst = [v for v in rows if v[1] is not None and "INSTALACAO" in v[1] and v[2] in gross.MARKETS and v[3] is not None]
    cells = defaultdict(float)
    states = {v[3] for v in inst}
    for _, _, market, state, _, proj in inst:
        for key in ((state, market), (state, "INSTALACAO"), ("INSTALACAO", market), ("INSTALACAO", "INSTALACAO")):
            cells[key] += proj or 0.0
    want = {}
    for s in states:
        for m in gross.MARKETS:
            want[(s, m)] = cells[(s, m)]
        want[(s, "INSTALACAO")] = cells[(s, "INSTALACAO")]
    if states:
        for m in gross.MARKETS:
            want[("INSTALACAO", m)] = cells[("INSTALACAO", m)]
        want[("INSTALACAO", "INSTALACAO")] = cells[("INSTALACAO", "INSTALACAO")]
    got = {(r.state, r.market): r.projected for r in gross.installation_pivot(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)

    mig = [v for v in rows if v[1] is not None and "MIGRACAO" in v[1] and v[2] in gross.MARKETS]
    tot = defaultdict(lambda: [0.0, 0.0])
    for _, _, market, _, prod, proj in mig:
        for key in (market, "MIGRACAO"):
            tot[key][0] += prod or 0.0
            tot[key][1] += proj or 0.0
    got = {r.market: (r.produced, r.projected) for r in gross.migration_summary(spark, folder).collect()}
    assert got.keys() == tot.keys()
    assert all(abs(got[k][0] - tot[k][0]) < 1e-6 and abs(got[k][1] - tot[k][1]) < 1e-6 for k in tot)


def _fact(folder):
    return pq.read_table(f"{folder}/sales_records.parquet").to_pylist()


def _code(x):
    return None if x is None else x.rstrip(" ").upper()


def test_approx_distinct_cities_within_bounds(spark, folder):
    exact = defaultdict(set)
    for r in _fact(folder):
        key = (_code(r["territory"]), r["month"])
        exact.setdefault(key, set())
        if r["city"] is not None:
            exact[key].add(r["city"].rstrip(" ").upper())
    got = {(r.territory, r.month): r.cities for r in sales.approx_distinct_cities_by_territory(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, cities in exact.items():
        n = len(cities)
        if n < 100:
            assert got[k] == n, (k, got[k], n)
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, folder):
    values = defaultdict(list)
    for r in _fact(folder):
        if r["qty"] is not None and not math.isnan(r["qty"]):
            values[_code(r["territory"])].append(r["qty"])
    got = {r.territory: r for r in sales.approx_qty_quantiles_by_territory(spark, folder).collect()}
    assert got.keys() == values.keys()
    for t, xs in values.items():
        xs.sort()
        n = len(xs)
        row = got[t]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert v in xs
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def si_label(x):
    """Plain-Python two-significant-digit SI label."""
    if x == 0:
        return "0.0"
    ax = abs(x)
    e0 = math.floor(math.log10(ax))
    scaled = ax / 10 ** (e0 - 1) if e0 >= 1 else ax * 10 ** (1 - e0)
    m = math.floor(scaled + 0.5)
    e = e0
    if m >= 100:
        m, e = 10, e0 + 1
    p = max(-8, min(8, e // 3))
    i = e - 3 * p + 1
    d = str(m)
    body = d[0] + "." + d[1] if i == 1 else d if i == 2 else d + "0"
    prefixes = ["y", "z", "a", "f", "p", "n", "µ", "m", "", "k", "M", "G", "T", "P", "E", "Z", "Y"]
    return ("-" if x < 0 else "") + body + prefixes[p + 8]


def test_format_si_matches_rule(spark, folder):
    rows = sales.format_si(spark, folder).collect()
    assert rows
    for r in rows:
        assert r.label == si_label(r.qty), (r.qty, r.label)
