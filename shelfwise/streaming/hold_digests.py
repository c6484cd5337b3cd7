"""Hold confirmations as a Structured Streaming job.

New holds arrive as files in a landing folder, in arrival order. The stream
reads them with the declared ``holds`` schema and keeps the non-interlibrary holds
placed after the start cursor. Each micro-batch resolves its holds to titles and addresses,
looking up only the titles it has, and drops the lines that were delivered before. It then writes one digest per
address to an outbox table, partitioned by batch id.

Delivered lines are remembered in a ledger: a table with one folder per day on which holds were
placed. A batch reads only the days of its own lines, so nothing that a batch holds in memory or
looks through grows with the age of the stream.

Exactly-once delivery rests on three pieces:

* the checkpoint records which files each batch read, so a restart resumes where
  the last committed batch ended;
* a replayed batch ignores its own lines in the ledger and rewrites its own ``batch_id``
  partitions of outbox and ledger instead of appending a second copy;
* redelivered holds give lines that the ledger has, and are dropped.

Late rows (placed before rows already seen) are still confirmed, unless ``late_tolerance`` is given;
then rows that arrive later than that are dropped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.config import CATALOGUE_RECORD_URL, FIRST_CURSOR
from shelfwise.functions.text import digest_title
from shelfwise.operators.holds import digest_lines, new_holds_from
from shelfwise.session import materialize, new_run_dir, path_exists
from shelfwise.sources.library import Library, as_instant, utc_wall_clock
from shelfwise.sources.schema import TABLE_SCHEMAS

LINE_KEY = ("email", "bib_num", "t", "title")

OUTBOX_SCHEMA = (
    "email string, n_holds int, body string, "
    "lines array<struct<t: timestamp_ntz, bib_num: int, title: string>>, batch_id long"
)


#: Delivered lines; the days and batches are folders.
LEDGER_SCHEMA = "email string, bib_num int, t timestamp_ntz, title string, day date, batch_id long"


def hold_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of holds files in ``landing`` with the declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["holds"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def confirmable(holds: DataFrame, since: datetime = FIRST_CURSOR, late_tolerance: str | None = None) -> DataFrame:
    """The non-interlibrary holds of a stream that were placed after ``since``, a test on the stored instant."""
    h = holds.filter((F.col("placed_gmt") > F.lit(as_instant(since))) & (F.col("is_ill") == F.lit(False)))
    if late_tolerance:
        h = h.withWatermark("placed_gmt", late_tolerance).dropDuplicatesWithinWatermark(["id"])
    return h


def new_hold_lines(holds: DataFrame, lib: Library) -> DataFrame:
    """Distinct ``email, bib_num, t, title`` rows of a batch of holds, with the ``day`` of ``t``.

    Titles are stripped as they are printed before repeats are dropped, so two forms of a title give one line.
    Untitled rows are dropped here: they produce no line.
    """
    rows = new_holds_from(lib, holds.withColumn("placed_gmt", utc_wall_clock(F.col("placed_gmt"))))
    lines = rows.filter(F.col("title").isNotNull()).withColumn("title", digest_title("title")).select(*LINE_KEY)
    return lines.distinct().withColumn("day", F.to_date("t"))


def undelivered(lines: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """The ``lines`` that no batch but ``batch_id`` has delivered, by the ledger of their days."""
    spark = lines.sparkSession
    days = [f"{ledger}/day={row.day}" for row in lines.select("day").distinct().collect()]
    days = [day for day in days if path_exists(spark, day)]
    if not days:
        return lines
    earlier = spark.read.schema(LEDGER_SCHEMA).option("basePath", ledger).parquet(*days)
    same = [lines[key].eqNullSafe(earlier[key]) for key in ("day", *LINE_KEY)]
    return lines.join(earlier.filter(F.col("batch_id") != batch_id), same, "left_anti")


def batch_digests(lines: DataFrame, batch_id: int, link_base: str = CATALOGUE_RECORD_URL) -> DataFrame:
    """One digest per address of a micro-batch, with its lines kept for audit."""
    detail = digest_lines(lines, link_base)
    grouped = detail.groupBy("email").agg(
        F.array_sort(F.collect_list(F.struct("t", "bib_num", "title", "line"))).alias("lines")
    )
    return grouped.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        "email",
        F.size("lines").cast("int").alias("n_holds"),
        F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("body"),
        F.transform("lines", lambda x: F.struct(x["t"].alias("t"), x["bib_num"].alias("bib_num"), x["title"].alias("title"))).alias("lines"),
    )


def start_hold_digest_stream(
    spark: SparkSession,
    landing: str,
    lib: Library,
    outbox: str,
    checkpoint: str,
    since: datetime = FIRST_CURSOR,
    late_tolerance: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the confirmation stream; ``available_now`` drains the landing folder and stops.

    The ledger of delivered lines is kept beside ``outbox``, in the folder of that name with ``_ledger`` added.
    """
    ledger = f"{outbox.rstrip('/')}_ledger"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Streams run without adaptive execution. The written holds are read by the outer session,
        # whose joins split the holds of a bestseller among tasks.
        landed = new_run_dir(spark, "hold-batches")
        batch.write.parquet(landed)
        holds = spark.read.schema(batch.schema).parquet(landed)
        lines = materialize(undelivered(materialize(new_hold_lines(holds, lib)), ledger, batch_id))
        for rows, parts, path in (
            (batch_digests(lines, batch_id), ["batch_id"], outbox),
            (lines.withColumn("batch_id", F.lit(batch_id).cast("long")), ["day", "batch_id"], ledger),
        ):
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)

    # An outbox without deliveries can be read too.
    spark.createDataFrame([], OUTBOX_SCHEMA).write.mode("append").partitionBy("batch_id").parquet(outbox)
    holds = confirmable(hold_stream(spark, landing, max_files_per_trigger), since, late_tolerance)
    writer = holds.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def delivered_lines(spark: SparkSession, outbox: str) -> DataFrame:
    """Every line in the outbox: ``email, bib_num, t, title`` (title as printed)."""
    box = spark.read.schema(OUTBOX_SCHEMA).parquet(outbox)
    return box.select("email", F.explode("lines").alias("l")).select(
        "email", F.col("l.bib_num").alias("bib_num"), F.col("l.t").alias("t"), F.col("l.title").alias("title")
    )
