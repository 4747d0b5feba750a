"""The streaming jobs give the batch results, whatever the file split, and
survive a restart from their checkpoint."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from monthend.operators import aggregates as agg
from monthend.operators import quality
from monthend.sources import append_changes, by_month, compact_changes, read_latest, read_sales_records, read_table
from monthend.streaming import jobs
from tests.conftest import normalise, tmp_folder


def landing(spark, odd, parts=3):
    """Write the odd sales records as several files in load order."""
    src = tmp_folder()
    fact = read_sales_records(spark, odd)
    ranked = fact.withColumn("_part", F.ntile(parts).over(Window.orderBy("loaded_at", "record_id")))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{src}/part={p:03d}")
    return src


def _stream(spark, path):
    return jobs.read_sales_stream(spark, path + "/*", files_per_trigger=1)


def test_validated_ingest_matches_batch_and_restarts(spark, odd):
    src = landing(spark, odd)
    root = tmp_folder()
    jobs.run_validated_ingest(_stream(spark, src), root)
    first = spark.read.parquet(f"{root}/clean")
    # Restart from the same checkpoint with every file reloaded under a new name.
    read_sales_records(spark, odd).write.mode("overwrite").parquet(f"{src}/part=999")
    jobs.run_validated_ingest(_stream(spark, src), root)
    clean = spark.read.parquet(f"{root}/clean").select(*quality.CLEAN_COLUMNS)
    want = quality.clean_records(read_sales_records(spark, odd)).select(*quality.CLEAN_COLUMNS)
    assert clean.count() == want.count() == first.count()
    assert clean.exceptAll(want).count() == 0
    assert clean.select("record_id").distinct().count() == clean.count()


def test_month_to_date_actuals_stream_matches_batch(spark, odd):
    src = landing(spark, odd)
    root = tmp_folder()
    cm, rm = read_table(spark, odd, "channel_map"), read_table(spark, odd, "region_map")
    jobs.run_month_to_date_actuals(_stream(spark, src), cm, rm, root)
    got = jobs.read_latest(spark, f"{root}/actuals", jobs.ACTUAL_KEYS, jobs.ACTUALS_LOG_SCHEMA)
    fact = read_sales_records(spark, odd).filter(F.col("month").isNotNull())
    want = agg.daily_actuals(fact, cm, rm, None, with_month=True)
    cols = ["month", "date", "indicator", "product", "unit", "management", "qty"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_daily_totals_independent_of_arrival(spark, odd):
    src = landing(spark, odd, parts=4)
    root = tmp_folder()
    jobs.run_daily_totals(_stream(spark, src), root)
    got = jobs.daily_totals(spark, root)
    fact = read_sales_records(spark, odd)
    one_batch = tmp_folder()
    jobs.run_daily_totals(jobs.sales_table_stream(spark, odd), one_batch)
    want = jobs.daily_totals(spark, one_batch)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    total_rows = fact.filter(agg.parse_day("date_text").isNotNull()).count()
    sums = got.agg(F.sum("rows"), F.sum("late_rows")).collect()[0]
    assert sums[0] + sums[1] == total_rows
    closed = jobs.closed_days(spark, root)
    assert 0 < closed.count() <= got.count()
    assert closed.select("indicator", "date").distinct().count() == closed.count()
    # A closed day's counted rows never change after it closed.
    final = {(r.indicator, r.date): r.rows for r in got.collect()}
    assert all(final[(r.indicator, r.date)] == r.rows for r in closed.collect())


def test_ingest_reads_only_the_months_of_its_batch(spark, capsys):
    path = tmp_folder()
    table = spark.createDataFrame([(1, "202401"), (2, "202402"), (3, "202403")], "record_id long, month string")
    table.write.mode("overwrite").partitionBy("month").parquet(path)
    stored = spark.read.schema(table.schema).parquet(path)
    batch = spark.createDataFrame([(9, "202402"), (8, "202402"), (7, "202405")], table.schema)
    near = jobs.same_months(stored, batch)
    assert [r.record_id for r in near.collect()] == [2]
    near.explain()
    plan = capsys.readouterr().out
    assert "202402" in plan.split("PartitionFilters")[1].split("]")[0]
    assert jobs.same_months(stored, batch.limit(0)).count() == 0


def test_compacted_log_gives_the_newest_rows_and_bears_replays(spark):
    path, schema = f"{tmp_folder()}/log", "day string, qty double, batch_id bigint"

    def publish(batch_id, rows):
        append_changes(spark.createDataFrame(rows, "day string, qty double"), path, batch_id)
        compact_changes(spark, path, ["day"], schema, batch_id, every=2)

    def current():
        return {r.day: r.qty for r in read_latest(spark, path, ["day"], schema).collect()}

    assert current() == {}
    publish(0, [("a", 1.0), (None, 5.0)])
    assert current() == {"a": 1.0, None: 5.0}
    publish(1, [("a", 2.0), ("b", None)])
    compacted = {"a": 2.0, "b": None, None: 5.0}
    assert current() == compacted
    publish(1, [("a", 2.0), ("b", None)])
    assert current() == compacted
    # Batches that the compaction covers are no longer read.
    append_changes(spark.createDataFrame([("a", -1.0)], "day string, qty double"), path, 0)
    assert current() == compacted
    publish(2, [("a", 3.0)])
    assert current() == compacted | {"a": 3.0}
    publish(3, [("c", 4.0)])
    assert current() == compacted | {"a": 3.0, "c": 4.0}


def test_clean_table_has_few_files_per_month(spark):
    rows = spark.range(4000).selectExpr("id", "cast(202401 + id % 4 as string) as month").repartition(16)
    path = tmp_folder()
    by_month(rows).write.mode("overwrite").partitionBy("month").parquet(path)
    stored = spark.read.parquet(path)
    assert stored.count() == 4000
    assert len(stored.inputFiles()) == 4


def test_repeated_rows_are_dropped_in_the_shuffle_by_month(spark):
    rows = spark.range(4000).selectExpr("id % 3000 as id", "if(id % 3000 < 2500, '202401', cast(202402 + id % 3 as string)) as month", "0.5D as qty")
    dealt = by_month(rows.repartition(16), distinct=True, rows=1000)
    path = tmp_folder()
    dealt.write.mode("overwrite").partitionBy("month").parquet(path)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("id").distinct().count() == 3000
    # The large month is split, each small one is a single file.
    files = [f.split("month=")[1][:6] for f in stored.inputFiles()]
    assert {m: files.count(m) for m in files} == {"202401": 4, "202402": 1, "202403": 1, "202404": 1}


def test_ingest_shuffles_whole_rows_once(spark, odd):
    fact = read_sales_records(spark, odd)
    clean = by_month(quality.clean_rows(quality.validated(fact)), months=fact, distinct=True)
    plan = clean._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert len(shuffled) == 1
    assert normalise(clean.collect()) == normalise(quality.clean_records(fact).collect())


@pytest.mark.parametrize(
    "job", [jobs.stream_validated_ingest, jobs.stream_month_to_date_actuals, jobs.stream_daily_totals_with_lateness]
)
def test_table_stored_as_folder_of_part_files(spark, odd, job):
    folder = tmp_folder()
    for name in ("channel_map", "region_map"):
        read_table(spark, odd, name).write.parquet(f"{folder}/{name}.parquet")
    read_sales_records(spark, odd).repartition(3).write.parquet(f"{folder}/sales_records.parquet")
    want = normalise(job(spark, odd).collect())
    assert want
    assert normalise(job(spark, folder).collect()) == want
