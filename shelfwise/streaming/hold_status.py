"""The present state of every request, kept current from the stream of status changes.

A request's state is its newest change, however late older ones arrive. It is the greatest of its changes, and greatest
values can be taken in any order and as often as one likes. So no state is kept in the stream: each batch writes
the newest changes that it saw itself, and a reader takes the greatest again over what the batches wrote.

So that readers need not go through all batches, every few batches the whole table is written anew.
``{table}/changes/batch=N`` holds what batch N saw, ``{table}/full/batch=N`` all requests up to batch N. Readers start
from the newest full folder that is complete. Older folders are never read again and can be deleted at any time.

After a restart the checkpoint repeats the last open batch, which writes its own folders anew. Redelivered
changes are equal to earlier ones and alter nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.sources.library import utc_wall_clock
from shelfwise.sources.schema import TABLE_SCHEMAS

STATE_SCHEMA = (
    "hold_id long, newest struct<changed_gmt: timestamp, id: long, status: string, item_record_id: long>, placed_gmt timestamp"
)


def newest_changes(changes: DataFrame) -> DataFrame:
    """The newest change of each request, and when it was first placed, as far as ``changes`` tell."""
    return changes.groupBy("hold_id").agg(
        F.max(F.struct("changed_gmt", "id", "status", "item_record_id")).alias("newest"),
        F.min(F.when(F.col("status") == "0", F.col("changed_gmt"))).alias("placed_gmt"),
    )


def merged(states: DataFrame) -> DataFrame:
    """One row per request from the rows that several batches have of it."""
    return states.groupBy("hold_id").agg(F.max("newest").alias("newest"), F.min("placed_gmt").alias("placed_gmt"))


def complete_batches(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the ``batch=N`` folders that were written to the end, in order."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(int(mark.getPath().getParent().getName().removeprefix("batch=")) for mark in found or [])


def stored_states(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """What the batches (those ``before`` a number) wrote: the newest full table and the changes since."""

    def batches(kind: str) -> list[int]:
        return [n for n in complete_batches(spark, f"{table}/{kind}") if before is None or n < before]

    full = batches("full")[-1:]
    paths = [f"{table}/full/batch={n}" for n in full]
    paths += [f"{table}/changes/batch={n}" for n in batches("changes") if not full or n > full[0]]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)


def live_hold_status(spark: SparkSession, table: str) -> DataFrame:
    """``hold_id, status, item_record_id, since, placed_gmt`` of every request, as of the last finished batch.

    ``placed_gmt`` is the first time that the request was waiting, NULL if that is not known.
    """
    return merged(stored_states(spark, table)).select(
        "hold_id",
        "newest.status",
        "newest.item_record_id",
        utc_wall_clock(F.col("newest.changed_gmt")).alias("since"),
        utc_wall_clock(F.col("placed_gmt")).alias("placed_gmt"),
    )


def start_hold_status_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    full_every: int = 20,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the status table current from files of status changes that arrive in ``landing``.

    The whole table is written anew with every ``full_every``-th batch. ``available_now`` reads what has landed and stops.
    """

    def write_batch(batch: DataFrame, number: int) -> None:
        newest_changes(batch).write.mode("overwrite").parquet(f"{table}/changes/batch={number}")
        if (number + 1) % full_every == 0:
            own = spark.read.schema(STATE_SCHEMA).parquet(f"{table}/changes/batch={number}")
            states = stored_states(spark, table, before=number).unionByName(own)
            merged(states).write.mode("overwrite").parquet(f"{table}/full/batch={number}")

    reader = spark.readStream.schema(TABLE_SCHEMAS["hold_status_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(landing).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
