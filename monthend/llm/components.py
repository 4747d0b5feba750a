"""Written tables, tables sent to all tasks, and connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthend.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame as a table in the cluster's shared folder: lineage ends there and lost executors don't matter."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Size up to which a table is sent to all tasks.
SENT_BYTES = 64 << 20


def sent(table: DataFrame) -> DataFrame:
    """A table of numbers or short names to join by, sent to all tasks if it is small enough, so that what it meets stays in place.

    A larger one is left to a shuffle join.  A row in memory takes about 16 bytes a
    column and 16 of its own.
    """
    return F.broadcast(table) if table.count() * 16 * (len(table.columns) + 1) <= SENT_BYTES else table


def unused_name(table: DataFrame, name: str) -> str:
    """A column name that the table doesn't have yet."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in the edges (a, b); component is the smallest id reachable.

    Each step joins every id to the smallest label among its neighbours, then
    follows that label's own label.  The rows stay one per id and edge, so a hot
    id costs no more than its edges.  An empty edge table gives an empty result.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(both.where("a != b").distinct(), "edges")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("via")
        )
        jump = labels.select(F.col("id").alias("via"), F.col("component").alias("beyond"))
        stepped = written(
            lower.join(jump, "via", "left").select(
                "id", F.least("via", F.coalesce("beyond", "via")).alias("component"), "old"
            ),
            "labels",
        )
        labels = stepped.select("id", "component")
        if stepped.where("component != old").isEmpty():
            return labels
