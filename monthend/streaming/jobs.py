"""Streaming jobs over the sales records.

* Validated ingest: every micro-batch is validated; failures go to a
  quarantine table keyed by batch, clean rows are appended partitioned by
  month after an anti join on ``(month, record_id)`` against the clean table,
  so a reloaded record (or a replayed batch) adds no row.  Only the clean
  table's partitions of the batch's own months are read for it.
* Month-to-date actuals: a stateful aggregate (state = one running sum per
  booking month, day and series, bounded by the calendar) in update mode;
  changed totals are upserted into a merge-on-read table.
* Daily totals with lateness: a record counts for its day only if loaded
  before the day's close (midnight starting the fourth day after it); later
  ones are counted as late.  The split depends only on the row, so the result
  does not depend on arrival order.  Totals are upserted every batch, and a
  day is appended once to the closed-days table when the stream has seen a
  load past its close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthend.functions import code, parse_day
from monthend.operators import quality
from monthend.operators.enrich import with_management
from monthend.operators.filters import SALES_DETAILS, scope
from monthend.plans.runs import ACTUALS_HISTORY_UPSERT_SQL, SALES_RECORDS_INGEST_SQL
from monthend.plans.sqlparts import code as _c
from monthend.plans.sqlparts import day as _day
from monthend.session import run_dir
from monthend.sources import (
    SALES_RECORDS_SCHEMA,
    append_changes,
    by_month,
    compact_changes,
    read_latest,
    read_table,
    read_written,
    replace_partitions,
    written_or_none,
)

# Layout of the clean table written by the validated ingest.
CLEAN_SCHEMA = (
    "record_id bigint, date date, qty double, indicator string, detail string, product string, unit string, "
    "territory string, city string, channel string, loaded_at timestamp_ntz, month string"
)
# Rows of the merge-on-read change logs.
ACTUALS_LOG_SCHEMA = (
    "month string, date date, indicator string, product string, unit string, management string, qty double, "
    "batch_id bigint"
)
TOTALS_LOG_SCHEMA = (
    "indicator string, date date, qty double, rows bigint, late_rows bigint, last_loaded_at timestamp_ntz, "
    "batch_id bigint"
)
CLOSED_SCHEMA = "indicator string, date date, qty double, rows bigint, late_rows bigint, batch_id bigint"
ACTUAL_KEYS = ["month", "date", "indicator", "product", "unit", "management"]
TOTAL_KEYS = ["indicator", "date"]
# Input of one micro-batch.
BYTES_PER_TRIGGER = 16 << 30
# Days after a sale day's end until the day closes.
CLOSE_AFTER_DAYS = 3


def read_sales_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Sales records as a stream of Parquet files, with the declared schema.

    Batches are sized by bytes unless ``files_per_trigger`` is given.
    """
    reader = spark.readStream.schema(SALES_RECORDS_SCHEMA)
    if files_per_trigger is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def sales_table_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of a folder of tables as a stream, be it one file or a folder of part files."""
    # A streaming source takes a single file only through a pattern; the braces match just this name.
    return read_sales_stream(spark, f"{folder}/{{sales_records.parquet}}")


def _run(writer, checkpoint: str, available_now: bool = True):
    q = writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q
    query = q.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- validated ingest


def same_months(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of a table partitioned by month that share a month with the batch.

    The months go into the plan as values, so that files of other partitions are never opened.
    """
    months = [r["month"] for r in batch.select("month").distinct().collect()]
    return table.filter(F.col("month").isin(months))


def ingest_batch(batch: DataFrame, batch_id: int, clean_path: str, quarantine_path: str) -> None:
    """Validate one micro-batch, quarantine its failures, append its new clean rows.

    The batch is read again for each step: its files cost less to read than a copy of all rows to keep.
    """
    checked = quality.validated(batch)
    bad = checked.filter(F.col("reason").isNotNull()).select(
        "record_id", "date_text", "month", "qty", "indicator", "reason"
    )
    replace_partitions(bad.withColumn("batch_id", F.lit(batch_id).cast("long")), quarantine_path, ["batch_id"])
    clean = quality.clean_rows(checked)
    existing = written_or_none(batch.sparkSession, clean_path, clean.schema)
    if existing is not None:
        known = same_months(existing, clean).select("month", "record_id")
        clean = clean.join(known, ["month", "record_id"], "left_anti")
    by_month(clean, months=batch, distinct=True).write.mode("append").partitionBy("month").parquet(clean_path)


def run_validated_ingest(stream: DataFrame, root: str, available_now: bool = True):
    """Start the validated ingest from ``stream`` into ``root/clean`` and ``root/quarantine``."""
    clean, quar = f"{root}/clean", f"{root}/quarantine"
    writer = stream.writeStream.foreachBatch(lambda b, i: ingest_batch(b, i, clean, quar))
    return _run(writer, f"{root}/_checkpoint", available_now)


def stream_validated_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the fact through validated ingest; returns the clean table."""
    root = out or run_dir(spark, "stream_validated_ingest")
    run_validated_ingest(sales_table_stream(spark, folder), root)
    return read_written(spark, f"{root}/clean", CLEAN_SCHEMA).select(*quality.CLEAN_COLUMNS)


# ---------------------------------------------------------------- month-to-date actuals


def actuals_stream(stream: DataFrame, channel_map: DataFrame, region_map: DataFrame) -> DataFrame:
    """Running daily sales (VL, new customers and acquisitions) per booking
    month, day and series; lookups are static and broadcast."""
    scoped = scope(stream, None, details=SALES_DETAILS, indicators=("VL",)).filter(F.col("month").isNotNull())
    enriched = with_management(
        scoped.select("month", "date_text", "qty", "indicator", "product", "unit", "territory", "channel"),
        channel_map, region_map,
    )
    return enriched.groupBy(
        "month",
        parse_day("date_text").alias("date"),
        code("indicator").alias("indicator"),
        code("product").alias("product"),
        code("unit").alias("unit"),
        F.col("management"),
    ).agg(F.sum("qty").alias("qty"))


def publish_actuals(batch: DataFrame, batch_id: int, path: str) -> None:
    """Upsert one batch of changed sums."""
    append_changes(batch, path, batch_id)
    compact_changes(batch.sparkSession, path, ACTUAL_KEYS, ACTUALS_LOG_SCHEMA, batch_id)


def run_month_to_date_actuals(stream: DataFrame, channel_map: DataFrame, region_map: DataFrame, root: str,
                              available_now: bool = True):
    """Start the actuals stream; changed totals are upserted under ``root/actuals``."""
    path = f"{root}/actuals"
    writer = actuals_stream(stream, channel_map, region_map).writeStream.outputMode("update").foreachBatch(
        lambda b, i: publish_actuals(b, i, path)
    )
    return _run(writer, f"{root}/_checkpoint", available_now)


def stream_month_to_date_actuals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the fact into the upserted daily actuals; returns the current table."""
    root = out or run_dir(spark, "stream_month_to_date_actuals")
    cm, rm = read_table(spark, folder, "channel_map"), read_table(spark, folder, "region_map")
    run_month_to_date_actuals(sales_table_stream(spark, folder), cm, rm, root)
    return read_latest(spark, f"{root}/actuals", ACTUAL_KEYS, ACTUALS_LOG_SCHEMA).select(*ACTUAL_KEYS, "qty")


# ---------------------------------------------------------------- daily totals with lateness


def close_time(day: Column, after_days: int = CLOSE_AFTER_DAYS) -> Column:
    """Midnight that starts the ``after_days + 1``-th day after ``day``."""
    return F.date_add(day, after_days + 1).cast("timestamp_ntz")


def totals_stream(stream: DataFrame, after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Running counted and late totals per indicator and day."""
    rows = stream.select(
        code("indicator").alias("indicator"), parse_day("date_text").alias("date"), "qty", "loaded_at"
    ).filter(F.col("date").isNotNull())
    counted = F.col("loaded_at") < close_time(F.col("date"), after_days)
    return rows.groupBy("indicator", "date").agg(
        F.sum(F.when(counted, F.col("qty"))).alias("qty"),
        F.count_if(counted).alias("rows"),
        F.count_if(~counted).alias("late_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def publish_totals(batch: DataFrame, batch_id: int, root: str, after_days: int = CLOSE_AFTER_DAYS) -> None:
    """Upsert one batch of changed totals, then append the days that closed.

    A day closes once the stream has seen a load at or after its close time;
    it is appended to ``root/closed`` exactly once (replaying a batch replaces
    its own partition).  Late rows keep updating the upserted totals.
    """
    spark = batch.sparkSession
    append_changes(batch, f"{root}/totals", batch_id)
    compact_changes(spark, f"{root}/totals", TOTAL_KEYS, TOTALS_LOG_SCHEMA, batch_id)
    current = read_latest(spark, f"{root}/totals", TOTAL_KEYS, TOTALS_LOG_SCHEMA)
    seen = current.agg(F.max("last_loaded_at").alias("_seen"))
    closed = current.join(F.broadcast(seen), close_time(F.col("date"), after_days) <= F.col("_seen"), "inner")
    published = written_or_none(spark, f"{root}/closed", CLOSED_SCHEMA)
    if published is not None:
        earlier = published.filter(F.col("batch_id") != batch_id).select(*TOTAL_KEYS)
        closed = closed.join(earlier, TOTAL_KEYS, "left_anti")
    out = closed.select("indicator", "date", F.coalesce("qty", F.lit(0.0)).alias("qty"), "rows", "late_rows")
    replace_partitions(out.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/closed", ["batch_id"])


def run_daily_totals(stream: DataFrame, root: str, after_days: int = CLOSE_AFTER_DAYS, available_now: bool = True):
    """Start the daily totals stream: totals upserted under ``root/totals``,
    each closed day appended once under ``root/closed``."""
    writer = totals_stream(stream, after_days).writeStream.outputMode("update").foreachBatch(
        lambda b, i: publish_totals(b, i, root, after_days)
    )
    return _run(writer, f"{root}/_checkpoint", available_now)


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Current daily totals: one row per indicator and day."""
    cur = read_latest(spark, f"{root}/totals", TOTAL_KEYS, TOTALS_LOG_SCHEMA)
    return cur.select("indicator", "date", F.coalesce("qty", F.lit(0.0)).alias("qty"), "rows", "late_rows")


def closed_days(spark: SparkSession, root: str) -> DataFrame:
    """The days published as closed, each once, with their counts at closing."""
    pub = written_or_none(spark, f"{root}/closed", CLOSED_SCHEMA)
    if pub is None:
        return spark.createDataFrame([], CLOSED_SCHEMA).drop("batch_id")
    return pub.drop("batch_id")


def stream_daily_totals_with_lateness(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the fact into daily totals with late rows split off; returns the final table."""
    root = out or run_dir(spark, "stream_daily_totals")
    run_daily_totals(sales_table_stream(spark, folder), root)
    return daily_totals(spark, root)


# ---------------------------------------------------------------- reference SQL (DuckDB)

STREAM_VALIDATED_INGEST_SQL = SALES_RECORDS_INGEST_SQL

STREAM_MONTH_TO_DATE_ACTUALS_SQL = ACTUALS_HISTORY_UPSERT_SQL

STREAM_DAILY_TOTALS_WITH_LATENESS_SQL = f"""
SELECT indicator, date, coalesce(sum(qty) FILTER (WHERE counted), 0) AS qty,
       count(*) FILTER (WHERE counted) AS rows, count(*) FILTER (WHERE NOT counted) AS late_rows
FROM (
  SELECT {_c('indicator')} AS indicator, d AS date, qty, loaded_at < CAST(d + {CLOSE_AFTER_DAYS + 1} AS TIMESTAMP) AS counted
  FROM (SELECT *, {_day('date_text')} AS d FROM sales_records) WHERE d IS NOT NULL
) GROUP BY ALL
"""
