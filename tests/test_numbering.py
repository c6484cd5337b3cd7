"""Row numbers that many tasks share, against a window over each whole group."""

from __future__ import annotations

from random import Random

from pyspark.sql import Window
from pyspark.sql import functions as F
from shelfwise.operators import numbering
from shelfwise.operators.numbering import numbered
from shelfwise.session import materialize
from shelfwise.sinks.files import number_lines, write_named_files


def test_numbers_match_a_window_over_each_group(spark):
    pick = Random(1)
    rows = [(pick.choice("aaaaaaaaab"), pick.choice([None, *range(50)]), i) for i in range(5000)] + [("c", 1, 5000)]
    table = spark.createDataFrame(rows, "file string, day int, id int").repartition(7)
    order = [F.col("day").desc_nulls_first(), F.col("id")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = numbered(table, "file", order, "line", first=2)
    expected = table.withColumn("line", (F.row_number().over(Window.partitionBy("file").orderBy(*order)) + 1).cast("int"))
    assert sorted(found.collect(), key=lambda r: r.id) == sorted(expected.collect(), key=lambda r: r.id)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert numbered(table.limit(0), "file", order, "line").isEmpty()


def test_a_large_group_is_numbered_by_many_tasks(spark, monkeypatch):
    written = []
    monkeypatch.setattr(numbering, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    table = spark.range(20_000).select(F.lit("a").alias("file"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert numbered(table, "file", [F.col("id")], "line").filter("line != id + 1").isEmpty()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    tasks = written[0].groupBy(F.shiftright("_place", 33)).count().collect()
    assert len(tasks) == 8 and max(r["count"] for r in tasks) < 5000


def test_parts_of_a_large_file_follow_one_another(spark, tmp_path):
    lines = number_lines(spark.range(3000), F.lit("a.txt"), F.col("id").cast("string"), [F.col("id")])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_named_files(lines, str(tmp_path / "out"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted((tmp_path / "out" / "file=a.txt").glob("part-*.txt"))
    assert len(parts) > 1
    assert "".join(p.read_text() for p in parts).split() == [str(i) for i in range(3000)]
