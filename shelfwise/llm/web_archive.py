"""A content-addressed store of WARC records.

Crawled pages become WARC records. A payload's bytes are stored once, under their
SHA-256 digest; the exact head of each record (WARC header and HTTP header) is
stored separately with the digest of its payload. The first record of a payload is
a ``response``, later ones are ``revisit`` records that refer to it. Reading
checks every payload against its digest, fails if one differs, and
puts the original records together again with a join.

Everything is written with DataFrame functions. Only digests and ids are grouped, with
partial counts before the shuffle, so a page that was captured a million times costs no more than a count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_URN = "urn:x-record:"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest of binary data in upper-case base 32, as WARC headers write it.

    Five hexadecimal digits are four digits of base 32.
    """
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    fives = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fives), digits, BASE32)


@dataclass(frozen=True)
class Archive:
    """The folders of an archive's payloads and record heads."""

    payloads: str
    heads: str


def _head(captured: str, least_bytes: int) -> Column:
    """The WARC and HTTP header of a record from its columns."""
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")) & (F.col("size") >= least_bytes)
    name = lambda c: F.concat(F.lit(f"<{RECORD_URN}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    line = lambda key, value: F.concat(F.lit(f"{key}: "), value)
    common = [
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "")),  # null leaves the line out
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, line("WARC-Refers-To", name("first"))),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        line(
            "Content-Length",
            (F.lit(len(HTTP_HEAD)) + F.when(revisit, F.lit(0)).otherwise(F.col("size"))).cast("string"),
        ),
    ]
    return F.encode(F.concat(F.concat_ws(LINE, *common), F.lit(LINE + LINE + HTTP_HEAD)), "UTF-8")


def write_archive(
    pages: DataFrame,
    folder: str,
    captured: str,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> Archive:
    """Write one record per row of ``pages`` to a new archive in ``folder``.

    Among records of equal payloads the one with the smallest id is the response and
    the others revisit it; payloads under ``least_bytes`` are stored once too but
    all their records are responses. ``captured`` is the capture time for the headers
    (``2014-06-30T00:00:00Z``). A null page has an empty payload, a null address no
    ``WARC-Target-URI`` line. Rows that share id and page are each a response.
    A null id is never revisited. Other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    keyed = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    firsts = keyed.groupBy("digest").agg(F.min("id").alias("first"))

    # Records whose payload has no id at all keep one copy of it as well.
    kept = firsts.select("digest", F.coalesce(F.col("first").cast("string"), F.lit("")).alias("name"))
    named = keyed.select("digest", F.coalesce(F.col("id").cast("string"), F.lit("")).alias("name"), "payload")
    archive = Archive(f"{folder}/payloads", f"{folder}/heads")
    (
        named.join(kept, ["digest", "name"], "left_semi")
        .dropDuplicates(["digest", "name"])
        .select("digest", "payload")
        .write.parquet(archive.payloads)
    )
    described = keyed.select(
        "id", "url", "digest", base32_sha1(F.col("payload")).alias("sha1"), F.octet_length("payload").alias("size")
    )
    described.join(firsts, "digest").select(_head(captured, least_bytes).alias("head"), "digest").write.parquet(
        archive.heads
    )
    return archive


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """The archive's records: ``head``, ``payload`` and what their headers say.

    ``record_id``, ``record_type``, ``payload_digest``, ``refers_to`` and ``url`` are read
    from the head, ``payload_bytes`` and ``payload_sha1`` from the stored payload. A
    payload that does not match its digest, and a head without a payload, stop the job.
    """
    stored = spark.read.parquet(archive.payloads)
    sound = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    checked = stored.select(
        "digest",
        "payload",
        F.when(sound, F.octet_length("payload")).otherwise(F.raise_error("a payload differs from its digest")).alias(
            "payload_bytes"
        ),
        base32_sha1(F.col("payload")).alias("payload_sha1"),
    )
    heads = spark.read.parquet(archive.heads)
    text = F.decode("head", "UTF-8")
    field = lambda key: F.nullif(F.regexp_extract(text, rf"\r\n{key}: ([^\r\n]*)", 1), F.lit(""))
    number = lambda key: F.nullif(F.regexp_extract(text, rf"\r\n{key}: <{RECORD_URN}([^>\r\n]*)>", 1), F.lit(""))
    return (
        heads.join(checked, "digest", "left")
        .withColumn("payload_bytes", F.coalesce("payload_bytes", F.raise_error(F.lit("a payload is missing")).cast("int")))
        .select(
            number("WARC-Record-ID").alias("record_id"),
            field("WARC-Type").alias("record_type"),
            field("WARC-Target-URI").alias("url"),
            F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
            number("WARC-Refers-To").alias("refers_to"),
            "payload_bytes",
            "payload_sha1",
            "head",
            "payload",
        )
    )


def original_record(head: str = "head", payload: str = "payload", record_type: str = "record_type") -> Column:
    """The bytes of a record as it was written: head, payload and the closing empty lines.

    A revisit record has no payload of its own; see :func:`full_capture`.
    """
    end = F.encode(F.lit(LINE + LINE), "UTF-8")
    return F.when(F.col(record_type) == "revisit", F.concat(F.col(head), end)).otherwise(
        F.concat(F.col(head), F.col(payload), end)
    )


def full_capture(head: str = "head", payload: str = "payload") -> Column:
    """The bytes of a response record with the payload, also for a record that was written as a revisit."""
    text = F.regexp_replace(F.decode(head, "UTF-8"), r"\r\n(WARC-Refers-To|WARC-Profile): [^\r\n]*", "")
    text = F.regexp_replace(text, r"\r\nWARC-Type: revisit", f"{LINE}WARC-Type: response")
    length = F.octet_length(payload) + len(HTTP_HEAD)
    line = F.concat(F.lit(f"{LINE}Content-Length: "), length.cast("string"))
    text = F.regexp_replace(text, F.lit(r"\r\nContent-Length: [0-9]+"), line)
    return F.concat(F.encode(text, "UTF-8"), F.col(payload), F.encode(F.lit(LINE + LINE), "UTF-8"))
