"""Running totals over a random order, without sending a group's rows through one task.

Rows are ordered by a hashed key.  Its leading bits cut every group into cells of
about the square root of the row count; totals run over the few cells first and
then inside each cell.  However large a group is, its rows spread over all tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_BITS = 63


def hashed_key(*columns: str | Column) -> Column:
    """A non-negative 63-bit hash to order rows by."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def with_cells(rows: DataFrame, n: int, key: str = "_key") -> DataFrame:
    """Add ``_cell``: the leading bits of the hashed key, for a table of ``n`` rows."""
    bits = math.ceil(math.log2(max(1, n)) / 2)
    return rows.withColumn("_cell", F.shiftright(F.col(key), KEY_BITS - bits))


def cell_totals(rows: DataFrame, group: str, value: str | Column) -> DataFrame:
    """Per group and cell: the sum of ``value``."""
    value = F.col(value) if isinstance(value, str) else value
    return rows.groupBy(group, "_cell").agg(F.sum(value).alias("_sum"))


def with_running_total(rows: DataFrame, totals: DataFrame, group: str, value: str | Column, out: str, *ties: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's earlier rows.

    ``totals`` comes from ``cell_totals`` on the same rows.  ``ties`` order rows
    with equal keys.
    """
    value = F.col(value) if isinstance(value, str) else value
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_cell", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_cell").orderBy("_key", *ties).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(offsets, [group, "_cell"]).withColumn(out, (F.col("_offset") + F.col("_inside")).cast("long")).drop("_offset", "_inside", "_cell")
