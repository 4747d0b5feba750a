"""Pivot tables with margins, kept in long form.

A pivot is built from pre-aggregated cells: each row label collects its
cells into a map (bounded by the pivot width), the column labels are
exploded from a literal list, and margins come from one grouping-sets
aggregate.  Column labels come from the caller or the calendar; labels that
only the data hold are found inside the plan, whatever their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _lit_struct(columns: Sequence[str], label: tuple, types: dict[str, str]) -> Column:
    return F.struct(*[F.lit(v).cast(types[c]).alias(c) for c, v in zip(columns, label)])


def pivot_grid(
    df: DataFrame,
    index: Sequence[str],
    columns: Sequence[str],
    value: str,
    column_labels: Sequence[tuple] | None = None,
) -> DataFrame:
    """Every (row label, column label) cell: the sum of ``value``, 0 when empty.

    Rows with a NULL row or column key are dropped, as a pivot table does.
    """
    index, columns = list(index), list(columns)
    keep = F.lit(True)
    for c in index + columns:
        keep = keep & F.col(c).isNotNull()
    cells = df.filter(keep).groupBy(*index, *columns).agg(F.sum(value).alias("_v"))
    if column_labels is None:
        # The result has a row for every pair of labels, so all pairs are wanted here.
        pairs = cells.select(*index).distinct().crossJoin(cells.select(*columns).distinct())
        return pairs.join(cells, index + columns, "left").select(
            *index, *columns, F.coalesce("_v", F.lit(0.0)).alias(value)
        )
    types = dict(df.select(*columns).dtypes)
    if not column_labels:
        return cells.select(*index, *columns, F.col("_v").alias(value)).limit(0)
    label = F.struct(*[F.col(c) for c in columns])
    per_row = cells.groupBy(*index).agg(
        F.map_from_entries(F.collect_list(F.struct(label, F.col("_v")))).alias("_cells")
    )
    labels = F.array(*[_lit_struct(columns, lab, types) for lab in column_labels])
    grid = per_row.select(*index, "_cells", F.explode(labels).alias("_lab"))
    return grid.select(
        *index,
        *[F.col(f"_lab.{c}").alias(c) for c in columns],
        F.coalesce(F.try_element_at(F.col("_cells"), F.col("_lab")), F.lit(0.0)).alias(value),
    )


def pivot_totals(
    df: DataFrame,
    index: Sequence[str],
    columns: Sequence[str],
    value: str,
    total_label: str = "TOTAL",
    column_labels: Sequence[tuple] | None = None,
    total_values: dict[str, object] | None = None,
) -> DataFrame:
    """Long-form pivot with a margin row, a margin column and the grand total.

    ``is_total_row`` marks totals over row labels (the row keys read
    ``total_label``), ``is_total_col`` totals over column labels.  A key whose
    type is not text gets NULL in margins unless ``total_values`` says otherwise.
    """
    index, columns = list(index), list(columns)
    grid = pivot_grid(df, index, columns, value, column_labels)
    types = dict(grid.dtypes)
    total_values = total_values or {}

    def margin(c: str) -> Column:
        if c in total_values:
            return F.lit(total_values[c]).cast(types[c])
        return F.lit(total_label) if types[c] == "string" else F.lit(None).cast(types[c])

    agg = grid.groupingSets(
        [index + columns, index, columns, []], *index, *columns
    ).agg(F.sum(value).alias(value), F.grouping(index[0]).alias("_gr"), F.grouping(columns[0]).alias("_gc"))
    row_total = F.col("_gr") == 1
    col_total = F.col("_gc") == 1
    return agg.select(
        *[F.when(row_total, margin(c)).otherwise(F.col(c)).alias(c) for c in index],
        *[F.when(col_total, margin(c)).otherwise(F.col(c)).alias(c) for c in columns],
        F.col(value),
        row_total.alias("is_total_row"),
        col_total.alias("is_total_col"),
    )


def widen(pivot: DataFrame, index: Sequence[str], columns: Sequence[str], value: str, total_label: str = "TOTAL") -> DataFrame:
    """A long pivot with margins as readers see it: one column per column label, the total last.

    Columns are named after the labels that the data hold, parts joined by " / ".
    ``is_total_row`` stays, to tell the total row from a row of that name.
    """
    name = F.concat_ws(" / ", *[F.col(c).cast("string") for c in columns])
    named = pivot.withColumn("_name", F.when(F.col("is_total_col"), F.lit(total_label)).otherwise(name))
    labels = [r["_name"] for r in pivot.filter(~F.col("is_total_col")).select(name.alias("_name")).distinct().orderBy("_name").collect()]
    return named.groupBy(*index, "is_total_row").pivot("_name", [*labels, total_label]).agg(F.first(value))
