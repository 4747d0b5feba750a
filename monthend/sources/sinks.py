"""Sinks: exports, full refreshes, partition replacement, snapshots, merges.

Every write is a bulk, parallel Spark write.  A job never overwrites a path
that the same plan reads: results are written to a fresh folder first when
the target is also an input.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def export_csv(
    df: DataFrame,
    root: str,
    run_key: str,
    order_by: list[str | Column],
    mode: str = "overwrite",
    sep: str = ";",
) -> str:
    """Export ``df`` sorted as ``sep``-separated text with a header into ``root/run_key``.

    The sort is a range-partitioned global sort, so the part files are in
    order and read back in name order give the sorted table.  Overwriting
    replaces only this run's folder; other run dates stay untouched.
    """
    path = f"{root.rstrip('/')}/{run_key}"
    (
        df.orderBy(*order_by)
        .write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv_export(spark: SparkSession, path: str, schema: str, sep: str = ";") -> DataFrame:
    """Read an export written by :func:`export_csv` back with a declared schema."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("dateFormat", "yyyy-MM-dd")
        .schema(schema)
        .csv(path)
    )


#: Which versions of a published table are complete, the newest with the highest number.
VERSIONS_SCHEMA = "version long, folder string"
#: Batches between two compactions of a change log.
COMPACT_EVERY = 50


def written_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path`` with ``schema``, or None before its first write."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return None
    return read_written(spark, path, schema)


def refresh_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` in full; returns the new table.

    The result is written whole to a folder of its own.  Only then is that folder
    listed as the newest version, by one small file that appears at once.  Until then,
    and if anything fails, readers keep the old table.  ``df`` may read the old table.
    Older versions stay in place for readers that are still using them.
    """
    spark = df.sparkSession
    versions = written_or_none(spark, f"{path}/versions", VERSIONS_SCHEMA)
    last = versions.agg(F.max("version")).first()[0] if versions is not None else 0
    folder = f"version-{last + 1}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(last + 1, folder)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return read_refreshed(spark, path, df.schema)


def read_refreshed(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The newest version of a table that :func:`refresh_table` wrote, or None before its first write."""
    versions = written_or_none(spark, f"{path}/versions", VERSIONS_SCHEMA)
    if versions is None:
        return None
    newest = versions.orderBy(F.desc("version")).first()
    return read_written(spark, f"{path}/{newest['folder']}", schema)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rerunning with the same rows leaves one copy; other partitions are kept.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Overwrite one partition of a table, also when ``df`` has no rows left for it."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table this library wrote, with its schema declared.

    Partition values are text in folder names; declaring the schema keeps a
    ``month`` such as ``202401`` a string instead of an inferred integer.
    """
    return spark.read.schema(schema).parquet(path)


def append_rows(df: DataFrame, path: str, columns: list[str], partition_cols: Sequence[str] = ()) -> None:
    """Append rows to a table by column name (never by position), in the table's own partitions."""
    df.select(*columns, *partition_cols).write.mode("append").partitionBy(*partition_cols).parquet(path)


def snapshot(df: DataFrame, path: str, run_date: dt.date | str, column: str = "run_date") -> None:
    """Keep a run-dated copy of ``df`` under its own ``run_date`` partition."""
    replace_partitions(df.withColumn(column, F.lit(run_date).cast("date")), path, [column])


def write_report(tables: dict[str, DataFrame], root: str, run_date: dt.date | str) -> dict[str, str]:
    """Publish named report tables together, one dataset per name and run date."""
    out = {}
    for name, table in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        snapshot(table, path, run_date)
        out[name] = path
    return out


def stamp_load(status: DataFrame, at: dt.datetime | str) -> DataFrame:
    """Every status row with ``loaded_at`` replaced by the run's load time as text."""
    stamp = F.date_format(F.lit(at).cast("timestamp_ntz"), "yyyy-MM-dd HH:mm:ss")
    return status.withColumn("loaded_at", stamp)


#: Rows of one month that a task writes at most, on average; few enough to be sorted in memory.
MONTH_ROWS = 1_000_000


def by_month(df: DataFrame, months: DataFrame | None = None, distinct: bool = False, rows: int = MONTH_ROWS) -> DataFrame:
    """The rows brought together by month before a write partitioned by it.

    A month of more than ``rows`` rows is dealt over several tasks, smaller ones
    share some, so the number of files follows the data.  With ``distinct``, repeated
    rows are dropped on the way: equal rows meet in one task, so the rows are shuffled
    only once.  ``months`` may name a table that has the month of every row of ``df``
    and is cheaper to count.
    """
    sizes = (df if months is None else months).groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    found = sizes.groupBy(F.when(F.col("n") > rows, F.col("month")).alias("month")).agg(F.sum("n").alias("n")).collect()
    # A small month stays in one task and so in one file, however many tasks there are.
    tasks = 1 + 16 * sum(r["n"] for r in found if r["month"] is None) // rows
    large = []
    for r in found:
        if r["month"] is not None:
            large.append((r["month"], tasks, -(-r["n"] // rows)))
            tasks += large[-1][2]
    shared = large[0][1] if large else tasks
    split = df.sparkSession.createDataFrame(large, "month string, _first int, _tasks int")
    task = F.coalesce(
        F.col("_first") + F.pmod(F.xxhash64(*df.columns), F.col("_tasks")), F.pmod(F.xxhash64("month"), F.lit(shared))
    )
    dealt = df.join(F.broadcast(split), "month", "left").select(*df.columns, task.cast("int").alias("_task"))
    dealt = dealt.repartitionById(tasks, F.col("_task"))
    return (dealt.distinct() if distinct else dealt).select(*df.columns)


def append_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Record one batch of upserts; replaying the same batch replaces its rows.

    The table is merge-on-read: every batch of changed rows is stored under its
    ``batch_id`` and :func:`read_latest` keeps the newest row per key.
    """
    replace_partitions(changes.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ["batch_id"])


def compact_changes(
    spark: SparkSession, path: str, keys: list[str], schema: str, batch_id: int, every: int = COMPACT_EVERY
) -> None:
    """After every ``every``-th batch, keep the current rows as a table of their own.

    :func:`read_latest` then starts from that table and reads only later batches,
    so a read costs the current rows and at most ``every`` batches, however long the
    stream has been running.  The log stays whole: a batch may be replayed, and
    its folders up to the last compaction can be removed by a retention rule.
    """
    if (batch_id + 1) % every == 0:
        current = read_latest(spark, path, keys, schema)
        refresh_table(current.withColumn("batch_id", F.lit(batch_id).cast("long")), compacted_path(path))


def compacted_path(path: str) -> str:
    """Where the compacted rows of the change log at ``path`` are kept."""
    return f"{path.rstrip('/')}-compacted"


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Current state of a merge-on-read table: the newest row of every key.

    ``schema`` declares the logged rows (``batch_id`` included); a table with
    no batch yet reads as empty.  Batches that a compaction covers are not read.
    """
    log = written_or_none(spark, path, schema)
    if log is None:
        log = spark.createDataFrame([], schema)
    compacted = read_refreshed(spark, compacted_path(path), schema)
    if compacted is not None:
        covered = compacted.agg(F.max("batch_id")).first()[0]
        if covered is not None:
            log = compacted.unionByName(log.filter(F.col("batch_id") > covered))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
