"""Validation, quarantine, duplicate and lateness reports for the sales fact,
and the calendar tables derived from its sale days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthend.functions import city_name, code, date_key, management_rule, parse_day, run_calendar_columns
from monthend.operators.aggregates import sum0
from monthend.operators.enrich import channel_lookup, region_lookup
from monthend.operators.filters import SALES_DETAILS

INDICATORS = ("VL", "VLL", "GROSS")

CLEAN_COLUMNS = [
    "record_id", "date", "month", "qty", "indicator", "detail", "product",
    "unit", "territory", "city", "channel", "loaded_at",
]


def failed_rule(day: Column) -> Column:
    """The first validation rule a sales record fails, or NULL when it passes.

    Rules in order: ``bad_date`` (no parsable day), ``bad_month`` (month
    missing or neither the day's month nor the next one), ``null_qty``,
    ``bad_indicator`` (not VL, VLL or GROSS once trimmed and upper-cased).
    """
    month = F.col("month")
    day_month = F.date_format(day, "yyyyMM")
    next_month = F.date_format(F.add_months(day, 1), "yyyyMM")
    return (
        F.when(day.isNull(), F.lit("bad_date"))
        .when(month.isNull() | ~((month == day_month) | (month == next_month)), F.lit("bad_month"))
        .when(F.col("qty").isNull(), F.lit("null_qty"))
        .when(~F.upper(F.trim(F.col("indicator"))).isin(*INDICATORS), F.lit("bad_indicator"))
    )


def validated(fact: DataFrame) -> DataFrame:
    """The fact with ``date`` parsed and ``reason`` = first failed rule (NULL if valid)."""
    day = parse_day("date_text")
    return fact.withColumn("date", day).withColumn("reason", failed_rule(F.col("date")))


def clean_rows(checked: DataFrame) -> DataFrame:
    """Valid rows in the clean layout, codes normalised (not yet deduplicated)."""
    return checked.filter(F.col("reason").isNull()).select(
        "record_id", "date", "month", "qty",
        code("indicator").alias("indicator"),
        code("detail").alias("detail"),
        code("product").alias("product"),
        code("unit").alias("unit"),
        code("territory").alias("territory"),
        city_name("city").alias("city"),
        code("channel").alias("channel"),
        "loaded_at",
    )


def drop_reloaded(clean: DataFrame) -> DataFrame:
    """One row per ``record_id``.

    A reloaded record repeats the whole row, so dropping repeated rows is the
    same as keeping one row per id; it runs as a plain hash aggregate with a
    map-side step, where keeping the first row per id would sort.
    """
    return clean.distinct()


def clean_records(fact: DataFrame) -> DataFrame:
    """One row per distinct valid ``record_id`` (reloaded copies are identical)."""
    return drop_reloaded(clean_rows(validated(fact)))


def coverage(fact: DataFrame, channel_map: DataFrame, region_map: DataFrame, cells: dict[str, Sequence[str]]) -> DataFrame:
    """Account for all VL and VLL sales on their way to the projected series, by booking month and indicator.

    ``cells`` lists the products, units and management units that are projected.
    Records are put together by id first, which tells copies from first loads, then by
    what decides their way.  The lookups give each such group a list of management
    units, one for every matching row, so nothing is multiplied and the fact is read once.
    """
    keys = ["month", "date_text", "indicator", "detail", "product", "unit", "territory", "channel"]
    record = fact.filter(code("indicator").isin("VL", "VLL")).groupBy("record_id").agg(
        F.first(F.struct(*keys, "qty")).alias("r"), F.count(F.lit(1)).alias("copies")
    )
    groups = record.groupBy(
        "r.month", code("r.indicator").alias("indicator"), F.coalesce(code("r.detail").isin(*SALES_DETAILS), F.lit(False)).alias("counted"),
        parse_day("r.date_text").isNotNull().alias("dated"), code("r.product").alias("product"), code("r.unit").alias("unit"),
        code("r.territory").alias("territory"), code("r.channel").alias("channel"),
    ).agg(sum0("r.qty").alias("sold"), sum0(F.col("r.qty") * F.col("copies")).alias("qty"))
    channels = channel_lookup(channel_map).groupBy("_channel_key").agg(F.collect_list(F.struct("management_type", "final_channel")).alias("channels"))
    regions = region_lookup(region_map).groupBy("_territory_key").agg(F.collect_list(F.struct("region_code")).alias("regions"))
    joined = groups.join(channels, F.col("channel") == F.col("_channel_key"), "left").join(
        regions, F.col("territory") == F.col("_territory_key"), "left"
    )
    # Without a match there is one row with NULLs, as in a left join.
    channels = F.coalesce("channels", F.expr("array(named_struct('management_type', string(null), 'final_channel', string(null)))"))
    regions = F.coalesce("regions", F.expr("array(named_struct('region_code', string(null)))"))
    units = F.flatten(F.transform(channels, lambda c: F.transform(
        regions, lambda r: management_rule(c["management_type"], c["final_channel"], r["region_code"])
    )))
    inside = F.coalesce(F.col("product").isin(*cells["product"]) & F.col("unit").isin(*cells["unit"]), F.lit(False))
    joined = joined.withColumn("units", units)
    known = F.size(F.filter("units", lambda m: m.isNotNull()))
    wanted = F.when(inside, F.size(F.filter("units", lambda m: m.isin(*cells["management"])))).otherwise(0)
    on_its_way = F.col("counted") & F.col("dated")

    def rows(n: Column) -> Column:
        return sum0(F.when(on_its_way, F.col("qty") * n))

    return joined.groupBy("month", "indicator").agg(
        sum0("sold").alias("sold"),
        sum0(F.col("qty") - F.col("sold")).alias("reloaded"),
        rows(F.size("units") - 1).alias("lookup_repeats"),
        sum0(F.when(~F.col("counted"), F.col("qty"))).alias("other_detail"),
        sum0(F.when(F.col("counted") & ~F.col("dated"), F.col("qty"))).alias("no_day"),
        rows(F.size("units") - known).alias("no_management"),
        rows(known - wanted).alias("other_series"),
        rows(wanted).alias("projected"),
    )


def quarantine(fact: DataFrame) -> DataFrame:
    """Every failing input row with the first failed rule as ``reason``."""
    return validated(fact).filter(F.col("reason").isNotNull()).select(
        "record_id", "date_text", "month", "qty", "indicator", "reason"
    )


def duplicate_records(fact: DataFrame) -> DataFrame:
    """Records loaded more than once, with the number of copies."""
    return (
        fact.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("qty").alias("qty"))
        .filter(F.col("copies") > 1)
    )


def late_rows(fact: DataFrame, grace_days: int = 1) -> DataFrame:
    """Per sale month: rows, rows loaded more than ``grace_days`` after the sale day, delay."""
    delay = F.datediff(F.to_date("loaded_at"), F.col("day"))
    return (
        fact.select(parse_day("date_text").alias("day"), "loaded_at")
        .filter(F.col("day").isNotNull())
        .groupBy(F.date_format("day", "yyyyMM").alias("sale_month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay > grace_days).alias("late_rows"),
            F.max(delay).cast("int").alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
        .select("sale_month", "rows", "late_rows", "late_share", "max_delay_days")
    )


def unmatched_keys(fact: DataFrame, channel_map: DataFrame, region_map: DataFrame) -> DataFrame:
    """Channel and territory codes of the fact that the lookups do not resolve.

    One aggregate reduces the fact to a row per code of either kind; only
    those few rows meet the lookup keys in an anti join.
    """
    kinds = ("channel", "territory")
    codes = F.explode(F.array(*(F.struct(F.lit(c).alias("lookup"), code(c).alias("value")) for c in kinds)))
    per_value = (
        fact.select(codes.alias("_key"), "qty")
        .select("_key.lookup", "_key.value", "qty")
        .filter(F.col("value").isNotNull())
        .groupBy("lookup", "value")
        .agg(F.count(F.lit(1)).alias("rows"), sum0("qty").alias("qty"))
    )
    known = (
        channel_lookup(channel_map).select(F.lit("channel").alias("lookup"), F.col("_channel_key").alias("value"))
        .unionByName(region_lookup(region_map).select(F.lit("territory").alias("lookup"), F.col("_territory_key").alias("value")))
    )
    return per_value.join(known, ["lookup", "value"], "left_anti").select("lookup", "value", "rows", "qty")


def distinct_days(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL parsed sale days."""
    return fact.select(parse_day("date_text").alias("date")).filter(F.col("date").isNotNull()).distinct()


def parsed_day_texts(fact: DataFrame) -> DataFrame:
    """Every distinct non-NULL day text with its lenient parse."""
    return (
        fact.select("date_text").filter(F.col("date_text").isNotNull()).distinct()
        .withColumn("date", parse_day("date_text"))
    )


def run_calendar(days: DataFrame, column: str = "date") -> DataFrame:
    """The run calendar for every candidate run date in ``days[column]``."""
    cols = run_calendar_columns(F.col(column))
    return days.select(*[c.alias(name) for name, c in cols.items()]).withColumn(
        "days_left", F.col("days_left").cast("int")
    )


def date_keys(days: DataFrame, column: str = "date") -> DataFrame:
    """Report keys of every day: yyyyMMdd, yyyyMM, yyyy-MM-dd, dd/MM/yyyy."""
    d = F.col(column)
    return days.select(
        d.alias("date"),
        date_key(d, "ymd").alias("ymd"),
        date_key(d, "ym").alias("ym"),
        date_key(d, "iso").alias("iso"),
        date_key(d, "dmy").alias("dmy"),
    )
