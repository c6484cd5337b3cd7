"""Row numbers in an order that many tasks share.

A window that numbers a whole file or category sorts it in one task. Here the rows are
sorted into ranges, one per task. Each range is numbered alone, and its numbers then go up by the
rows that the ranges before it hold of the same group. The counts are one small row per group and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import materialize


def numbered(
    rows: DataFrame, group: str, order: list[Column], name: str, first: int = 1, few_groups: bool = True
) -> DataFrame:
    """Add the int column ``name``: the place of each row in its group, counted from ``first``.

    ``order`` may hold sort expressions. Rows that are equal in it come in any order, but in one task. ``group``
    is a column without nulls. With ``few_groups`` it has so few values, such as file names, that one row per
    group and task fits into memory; otherwise the rows are joined with their counts by a shuffle.
    """
    # Finding the ranges reads the rows once more, so costly ones are better written first.
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # The number of the task is in the upper bits, the row's place in it in the lower 33.
    placed = materialize(sorted_rows.withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    ranges = placed.groupBy(group, "_range").agg(F.min("_place").alias("_start"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(group).orderBy("_range")) - F.col("_rows")
    ranges = ranges.select(group, "_range", (before - F.col("_start") + first).alias("_shift"))
    found = placed.join(F.broadcast(ranges) if few_groups else ranges, [group, "_range"])
    return found.select(*rows.columns, (F.col("_place") + F.col("_shift")).cast("int").alias(name))
