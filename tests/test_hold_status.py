"""The status table of requests: late, repeated and replayed changes, and restarts."""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from library_rows import utc
from shelfwise.sources.schema import TABLE_SCHEMAS
from shelfwise.streaming.hold_status import complete_batches, live_hold_status, start_hold_status_stream


def state_of(changes):
    """The newest change of each request and its first time waiting, from all changes at once."""
    found = {}
    for request in {c[1] for c in changes}:
        own = [c for c in changes if c[1] == request]
        newest = max(own, key=lambda c: (c[4], c[0]))
        placed = min((c[4].replace(tzinfo=None) for c in own if c[2] == "0"), default=None)
        found[request] = (newest[2], newest[3], newest[4].replace(tzinfo=None), placed)
    return found


def test_the_table_is_current_after_every_batch(spark, tmp_path):
    pick = Random(5)
    changes = [
        (n, pick.randrange(40), pick.choice("0ijt?"), pick.choice([None, 7, 8]), utc(2014, 1, 1) + timedelta(hours=pick.randrange(50)))
        for n in range(300)
    ]
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    for start in range(0, 300, 60):
        # The first changes are delivered again with each later file.
        rows = changes[start : start + 60] + changes[:10]
        spark.createDataFrame(rows, TABLE_SCHEMAS["hold_status_history"]).coalesce(1).write.mode("append").parquet(landing)
        start_hold_status_stream(spark, landing, table, checkpoint, full_every=2).awaitTermination()
        found = {r.hold_id: tuple(r)[1:] for r in live_hold_status(spark, table).collect()}
        assert found == state_of(changes[: start + 60])
    assert complete_batches(spark, f"{table}/full") == [1, 3]


def test_a_full_table_that_was_not_finished_is_not_read(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    assert live_hold_status(spark, table).isEmpty()
    row = (1, 5, "t", None, utc(2014, 1, 1))
    spark.createDataFrame([row], TABLE_SCHEMAS["hold_status_history"]).write.parquet(landing)
    start_hold_status_stream(spark, landing, table, checkpoint).awaitTermination()
    (tmp_path / "table" / "full" / "batch=0").mkdir(parents=True)
    assert [tuple(r) for r in live_hold_status(spark, table).collect()] == [(5, "t", None, datetime(2014, 1, 1), None)]
