"""The ledger of delivered confirmation lines, by which repeats are told apart."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from shelfwise.streaming.hold_digests import undelivered

LINES = "email string, bib_num int, t timestamp_ntz, title string"


def lines(spark, *rows):
    return spark.createDataFrame(rows, LINES).withColumn("day", F.to_date("t"))


def keep(rows, batch_id, ledger):
    rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("append").partitionBy("day", "batch_id").parquet(ledger)


def test_only_new_lines_pass_and_a_replayed_batch_ignores_its_own(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    old = ("a@x.example", 1, datetime(2014, 6, 25, 9), "one")
    shared = (None, 2, datetime(2014, 6, 25, 9), "two")
    new = ("a@x.example", 1, datetime(2014, 6, 26, 9), "one")
    batch = lines(spark, old, shared, new)
    assert undelivered(batch, ledger, 0).count() == 3
    keep(lines(spark, old, shared), 4, ledger)
    assert [r.t for r in undelivered(batch, ledger, 5).collect()] == [new[2]]
    assert undelivered(batch, ledger, 4).count() == 3


def test_only_the_days_of_a_batch_are_read(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    keep(lines(spark, *(("a", 1, datetime(2014, 6, day), "t") for day in range(1, 29))), 0, ledger)
    found = undelivered(lines(spark, ("a", 1, datetime(2014, 6, 3), "t"), ("b", 1, datetime(2014, 6, 3), "t")), ledger, 1)
    assert [r.email for r in found.collect()] == ["b"]
    assert {f.split("day=")[1][:10] for f in found.inputFiles()} == {"2014-06-03"}
