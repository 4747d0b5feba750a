"""Aggregates over the sales fact, the series history and the projections.

All are hash aggregates with a partial (map-side) step, so a hot territory
or day is combined inside each task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthend.functions import (
    city_key,
    city_name,
    code,
    parse_day,
    parse_slash_day,
    relative_change,
    to_quantity,
    week_bucket,
)
from monthend.operators.enrich import with_management
from monthend.operators.filters import SALES_DETAILS, exclude, scope

SERIES_KEYS = ["indicator", "product", "unit", "management"]


def sum0(c: str | Column) -> Column:
    """Sum ignoring NULLs, 0 when nothing is left."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def sum_if0(cond: Column, c: str = "qty") -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col(c))), F.lit(0.0))


def sales_days(fact: DataFrame) -> DataFrame:
    """The fact with ``day`` parsed leniently from ``date_text``."""
    return fact.withColumn("day", parse_day("date_text"))


def daily_actuals(
    fact: DataFrame,
    channel_map: DataFrame,
    region_map: DataFrame,
    months: Sequence[str] | str | None,
    indicators: Sequence[str] = ("VL",),
    details: Sequence[str] = SALES_DETAILS,
    with_month: bool = False,
) -> DataFrame:
    """Month-to-date actuals: sales summed by day, indicator, product, unit and management.

    ``months=None`` keeps every month; ``with_month`` adds the booking month
    to the grouping so several months can be computed in one pass.
    """
    scoped = scope(fact, months, details=details, indicators=indicators).select(
        "month", "date_text", "qty", "indicator", "product", "unit", "territory", "channel"
    )
    enriched = with_management(scoped, channel_map, region_map)
    keys = [
        parse_day("date_text").alias("date"),
        code("indicator").alias("indicator"),
        code("product").alias("product"),
        code("unit").alias("unit"),
        F.col("management"),
    ]
    if with_month:
        keys = [F.col("month")] + keys
    return enriched.groupBy(*keys).agg(F.sum("qty").alias("qty"))


def sale_rows(
    fact: DataFrame,
    channel_map: DataFrame,
    region_map: DataFrame,
    indicators: Sequence[str] = ("VL", "VLL"),
    details: Sequence[str] = SALES_DETAILS,
) -> DataFrame:
    """Sales of any booking month with day, codes, branch and management derived, not yet summed."""
    enriched = with_management(scope(fact, None, details=details, indicators=indicators), channel_map, region_map)
    return enriched.select(
        "month", parse_day("date_text").alias("date"),
        code("indicator").alias("indicator"), code("product").alias("product"), code("unit").alias("unit"), "management",
        code("territory").alias("branch"), "loaded_at", to_quantity("qty").alias("qty"),
    )


def restated_actuals(sales: DataFrame, earlier: Column, later: Column) -> DataFrame:
    """Daily actuals that records loaded from ``earlier`` to before ``later`` touched, at both times.

    ``sales`` comes from :func:`sale_rows`.  One aggregate gives both states, so the
    fact is read once.  A quantity is NULL if the row wasn't there, or only with NULLs.
    """
    known = sales.filter(F.col("month").isNotNull() & (F.col("loaded_at") < later))
    before = F.col("loaded_at") < earlier
    rows = known.groupBy("month", "date", *SERIES_KEYS).agg(
        F.sum(F.when(before, F.col("qty"))).alias("qty_before"),
        F.sum("qty").alias("qty_after"),
        F.count_if(~before).alias("_new"),
    )
    change = F.coalesce("qty_after", F.lit(0.0)) - F.coalesce("qty_before", F.lit(0.0))
    return rows.filter("_new > 0").drop("_new").withColumn("change", change)


def base_month_check(sales: DataFrame, base_month: str) -> DataFrame:
    """Net sales that the base month's ratios imply for every month, next to the real ones.

    A week of a series is covered if the base month has a ratio for the same series
    and week.  The ratio reaches the other months through a window over the weekly sums,
    where NULL keys meet NULL keys, so the fact is read once and nothing is joined.
    """
    series = ["product", "unit", "management"]
    weekly = sales.filter(F.col("month").isNotNull()).groupBy("month", *series, week_bucket("date").alias("week")).agg(
        sum_if0(F.col("indicator") == "VL").alias("vl"), sum_if0(F.col("indicator") == "VLL").alias("vll")
    )
    ratio = F.when(F.col("month") == base_month, F.try_divide("vll", "vl"))
    weekly = weekly.withColumn("ratio", F.max(ratio).over(Window.partitionBy(*series, "week")))
    covered = F.col("ratio").isNotNull()
    out = weekly.groupBy("month", *series).agg(
        F.sum(F.when(covered, F.col("vl"))).alias("qty_vl"),
        F.sum(F.when(covered, F.col("vll"))).alias("qty_vll"),
        F.sum(F.col("vl") * F.col("ratio")).alias("implied_vll"),
        sum_if0(~covered, "vl").alias("uncovered_vl"),
    )
    return out.select(
        "month", *series, "qty_vl", "qty_vll", "implied_vll",
        F.try_divide("implied_vll", "qty_vll").alias("ratio"), "uncovered_vl",
    )


def indicator_sums(
    fact: DataFrame,
    keys: Sequence[str] = ("product", "unit", "territory"),
    a: str = "VL",
    b: str = "VLL",
) -> DataFrame:
    """Side-by-side sums of two indicators per key combination; 0 when one is absent."""
    ind = code("indicator")
    return (
        fact.filter(ind.isin(a, b))
        .groupBy(*[code(k).alias(k) for k in keys])
        .agg(
            sum_if0(ind == a).alias("qty_a"),
            sum_if0(ind == b).alias("qty_b"),
        )
    )


def deflator(
    fact: DataFrame,
    channel_map: DataFrame,
    region_map: DataFrame,
    months: Sequence[str] | str,
    details: Sequence[str] = SALES_DETAILS,
) -> DataFrame:
    """Net-to-gross deflator: ``pct = sum(VLL) / sum(VL) - 1`` per product, unit,
    management and week-of-month bucket; NULL where there is no VL."""
    scoped = scope(fact, months, details=details, indicators=("VL", "VLL")).select(
        "date_text", "qty", "indicator", "product", "unit", "territory", "channel"
    )
    enriched = with_management(scoped, channel_map, region_map)
    ind = code("indicator")
    agg = enriched.groupBy(
        code("product").alias("product"),
        code("unit").alias("unit"),
        F.col("management"),
        week_bucket(parse_day("date_text")).alias("week"),
    ).agg(sum_if0(ind == "VL").alias("qty_vl"), sum_if0(ind == "VLL").alias("qty_vll"))
    return agg.withColumn("pct", relative_change("qty_vll", "qty_vl"))


def study_extract(fact: DataFrame, first: str, last: str, details: Sequence[str] = SALES_DETAILS) -> DataFrame:
    """Daily sums over a month range by product, indicator, unit, territory, city and channel."""
    scoped = scope(fact, (first, last), details=details, indicators=None, between=True)
    return scoped.groupBy(
        parse_day("date_text").alias("date"),
        code("product").alias("product"),
        code("indicator").alias("indicator"),
        code("unit").alias("unit"),
        code("territory").alias("territory"),
        city_name("city").alias("city"),
        code("channel").alias("channel"),
    ).agg(F.sum("qty").alias("qty"))


def exclude_base_and_gross(branch_projection: DataFrame) -> DataFrame:
    """Branch projections without base migrations and the gross indicator."""
    return exclude(branch_projection, {"detail": ["MIG BASE"], "indicator": ["GROSS"]})


def branch_summary(branch_projection: DataFrame, month: str) -> DataFrame:
    """One month's branch projections (no base migrations, no gross) summed by
    product, indicator, unit, branch and update time."""
    rows = exclude_base_and_gross(branch_projection.filter(F.col("month") == month))
    return rows.groupBy(
        code("product").alias("product"),
        code("indicator").alias("indicator"),
        code("unit").alias("unit"),
        code("territory").alias("branch"),
        F.col("updated_at"),
    ).agg(F.sum("qty").alias("qty"))


MONTH_EXTRACT_DIMS = [
    "kind_code", "product", "indicator", "detail", "date_text",
    "speed", "month", "unit", "segmentation", "cell_class",
]


def month_extract(fact: DataFrame, month: str) -> DataFrame:
    """One month summed over ten descriptive dimensions, exactly as stored."""
    return fact.filter(F.col("month") == month).groupBy(*MONTH_EXTRACT_DIMS).agg(F.sum("qty").alias("qty"))


def daily_by_product(fact: DataFrame, indicators: Sequence[str] = ("VL", "VLL", "GROSS")) -> DataFrame:
    """Daily quantity per product for each requested indicator (one aggregate for all)."""
    return (
        fact.filter(code("indicator").isin(*indicators))
        .select(code("indicator").alias("indicator"), parse_day("date_text").alias("date"),
                code("product").alias("product"), "qty")
        .filter(F.col("date").isNotNull() & F.col("product").isNotNull())
        .groupBy("indicator", "date", "product")
        .agg(sum0("qty").alias("qty"))
    )


def daily_total(fact: DataFrame) -> DataFrame:
    """One total per indicator and day, with the number of input rows."""
    return (
        fact.select(code("indicator").alias("indicator"), parse_day("date_text").alias("date"), "qty")
        .filter(F.col("date").isNotNull())
        .groupBy("indicator", "date")
        .agg(sum0("qty").alias("qty"), F.count(F.lit(1)).alias("rows"))
    )


def profile(df: DataFrame) -> DataFrame:
    """Per-column type, NULL count (NaN counts as NULL for doubles) and non-NULL count.

    One aggregate pass over the table, then an unpivot of the single row.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for name, typ in df.dtypes:
        c = F.col(f"`{name}`")
        miss = c.isNull() | F.isnan(c) if typ in ("double", "float") else c.isNull()
        exprs.append(F.count_if(miss).alias(f"_n{len(exprs)}"))
    counts = df.agg(*exprs)
    rows = [
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("column"), F.lit(typ).alias("type"),
                 F.col(f"_n{i + 1}").alias("nulls"))
        for i, (name, typ) in enumerate(df.dtypes)
    ]
    return (
        counts.select(F.col("_rows"), F.explode(F.array(*rows)).alias("_r"))
        .select("_r.pos", "_r.column", "_r.type", "_r.nulls", (F.col("_rows") - F.col("_r.nulls")).alias("non_nulls"))
        .orderBy("pos")
        .drop("pos")
    )


def indicator_day_totals(fact: DataFrame) -> DataFrame:
    """Daily totals per indicator (NULL qty ignored, NULL day dropped)."""
    return (
        fact.select(code("indicator").alias("indicator"), parse_day("date_text").alias("date"), "qty")
        .filter(F.col("date").isNotNull())
        .groupBy("indicator", "date")
        .agg(sum0("qty").alias("qty"))
    )


def iso_weekday(c: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(c) + 1).cast("int")


def weekday_profile(fact: DataFrame) -> DataFrame:
    """Average daily quantity per weekday and indicator over days that had sales."""
    return (
        indicator_day_totals(fact)
        .groupBy("indicator", iso_weekday("date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("days"), F.avg("qty").alias("mean_qty"))
    )


def week_bucket_totals(fact: DataFrame) -> DataFrame:
    """Quantity and rows by month, week-of-month bucket and indicator."""
    return fact.groupBy(
        F.col("month"),
        week_bucket(parse_day("date_text")).alias("week"),
        code("indicator").alias("indicator"),
    ).agg(sum0("qty").alias("qty"), F.count(F.lit(1)).alias("rows"))


def month_over_month(fact: DataFrame) -> DataFrame:
    """Monthly quantity per indicator and product with the change from the calendar month before."""
    monthly = (
        fact.filter(F.col("month").isNotNull())
        .groupBy("month", code("indicator").alias("indicator"), code("product").alias("product"))
        .agg(sum0("qty").alias("qty"))
    )
    # Months as numbers, so that the one before is at a distance of one; a key has a row per month at most.
    first = F.try_to_date(F.col("month"), "yyyyMM")
    number = F.year(first) * 12 + F.month(first)
    before = Window.partitionBy("indicator", "product").orderBy(number).rangeBetween(-1, -1)
    with_prev = monthly.withColumn("prev_qty", F.when(number.isNotNull(), F.sum("qty").over(before)))
    return with_prev.select(
        "month", "indicator", "product", "qty", "prev_qty",
        relative_change("qty", "prev_qty").alias("change"),
    )


def training_history(history: DataFrame, start: dt.date | str) -> DataFrame:
    """Daily history per series from ``start`` (``dd/MM/yyyy`` days), summed."""
    return (
        history.withColumn("date", parse_slash_day("date_text"))
        .filter(F.col("date") >= F.lit(start).cast("date"))
        .groupBy("date", *SERIES_KEYS)
        .agg(F.sum("qty").alias("qty"))
    )


def history_rows(history: DataFrame) -> DataFrame:
    """History rows with the day parsed: ``date, qty, indicator, product, unit, management``."""
    return history.select(parse_slash_day("date_text").alias("date"), "qty", *SERIES_KEYS)


def net_to_gross_daily_ratio(fact: DataFrame, details: Sequence[str] = SALES_DETAILS) -> DataFrame:
    """Daily ratio of net sales (VLL) to sales (VL) per product."""
    ind = code("indicator")
    return (
        fact.filter(code("detail").isin(*details) & ind.isin("VL", "VLL"))
        .select(parse_day("date_text").alias("date"), code("product").alias("product"), ind.alias("ind"), "qty")
        .filter(F.col("date").isNotNull() & F.col("product").isNotNull())
        .groupBy("date", "product")
        .agg(sum_if0(F.col("ind") == "VL").alias("qty_vl"), sum_if0(F.col("ind") == "VLL").alias("qty_vll"))
        .withColumn("ratio", F.try_divide(F.col("qty_vll"), F.col("qty_vl")))
    )


def approx_distinct_cities(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct cities per territory and month, from mergeable HLL sketches.

    With ``lg_k=14`` the relative standard error is about 0.8%; small groups
    stay in the sketch's exact list mode.
    """
    # A sketch ignores empty strings, but a blank city is a city too.
    city = F.concat(F.lit("="), city_key("city"))
    return (
        fact.select(code("territory").alias("territory"), "month", city.alias("city"))
        .groupBy("territory", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("city"), lg_k)).alias("cities"))
    )


def approx_qty_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record quantity per territory."""
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    return (
        fact.filter(F.col("qty").isNotNull())
        .groupBy(code("territory").alias("territory"))
        .agg(F.count("qty").alias("n"), q.alias("_q"))
        .select("territory", "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99"))
    )


def top_cities(fact: DataFrame, k: int = 5, indicator: str = "VL") -> DataFrame:
    """The ``k`` highest-quantity cities of every territory (ties by city name).

    Quantities are pre-aggregated per territory and city; the rank filter is
    planned as a window group limit, applied before and after the shuffle.
    """
    per_city = (
        fact.filter(code("indicator") == indicator)
        .select(code("territory").alias("territory"), city_key("city").alias("city"), "qty")
        .filter(F.col("territory").isNotNull() & F.col("city").isNotNull())
        .groupBy("territory", "city")
        .agg(F.sum("qty").alias("qty"))
    )
    w = Window.partitionBy("territory").orderBy(F.col("qty").desc_nulls_last(), F.col("city").asc())
    return (
        per_city.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("territory", F.col("rank").cast("int").alias("rank"), "city", "qty")
    )

