"""File outputs: notice files, vendor exports, search lists, feeds, histories.

Outputs are written by Spark's own writers so that every executor writes its
share in parallel. Two layouts are used:

* **Named files** (:func:`write_named_files`): a DataFrame of
  ``file, line, text`` is written as one directory per file name
  (``{path}/file={name}/part-*.txt``). The lines are dealt out by ranges, so a
  small file is one part and a large one several, in the order of their names.
  Used for notices, the day's checkout export, search lists and feed documents.
* **Parallel parts with a header** (:func:`write_parts_with_header`): the header
  is the first partition of a union, so ``part-00000`` holds it and the data
  parts follow; concatenated in name order they form the file. Used for the
  whole-catalogue holdings export, which must not funnel through one task.

Line text is rendered with built-in string functions (see
:func:`shelfwise.functions.text.render_line`); writing never collects data to
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.numbering import numbered

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("line", T.IntegerType(), False),
        T.StructField("text", T.StringType(), True),
    ]
)


def csv_quoted(col: Column) -> Column:
    """A value in double quotes with inner quotes doubled; NULL prints ``""``."""
    value = F.coalesce(col.cast("string"), F.lit(""))
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def plain(col: Column) -> Column:
    """A value as text, NULL as empty, nothing escaped."""
    return F.coalesce(col.cast("string"), F.lit(""))


def xml_escape(col: Column | str) -> Column:
    """Escape the five XML special characters and drop characters that XML forbids."""
    allowed = F.regexp_replace(col, r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]", "")
    out = F.replace(allowed, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def number_lines(
    rows: DataFrame, file: Column | str, text: Column, order: list[Column], first_line: int = 1
) -> DataFrame:
    """``file, line, text`` with lines numbered from ``first_line`` within each file.

    The tasks share the lines of a large file; see :func:`shelfwise.operators.numbering.numbered`.
    """
    f = F.col(file) if isinstance(file, str) else file
    keys = [f"_o{i}" for i in range(len(order))]
    staged = rows.select(f.alias("file"), text.alias("text"), *[o.alias(k) for o, k in zip(order, keys)])
    return numbered(staged, "file", [F.col(k) for k in keys], "line", first_line).select("file", "line", "text")


def header_lines(spark: SparkSession, headers: dict[str, str]) -> DataFrame:
    """Line 1 of each named file: its header (one row per file, also for empty files)."""
    return spark.createDataFrame([(name, 1, text) for name, text in headers.items()], LINES_SCHEMA)


def write_named_files(lines: DataFrame, path: str) -> None:
    """Write ``file, line, text`` rows as one folder per file name, with its lines in order.

    The tasks take ranges of lines, so a large file has several parts; in name order they form it.
    """
    (
        lines.repartitionByRange("file", "line")
        .sortWithinPartitions("file", "line")
        .select("file", "text")
        .write.mode("overwrite")
        .partitionBy("file")
        .text(path)
    )


def read_named_files(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``file, text`` rows written by :func:`write_named_files`."""
    return spark.read.text(path).select(F.col("file").cast("string"), F.col("value").alias("text"))


def write_parts_with_header(
    spark: SparkSession, rows: DataFrame, text: Column, header: str | None, path: str
) -> None:
    """Write ``text`` of every row in parallel parts; ``part-00000`` is the header."""
    body = rows.select(text.alias("value"))
    if header is not None:
        head = spark.createDataFrame([(header,)], "value string").coalesce(1)
        body = head.unionByName(body)
    body.write.mode("overwrite").text(path)


def write_part(df: DataFrame, path: str, column: str, value: str) -> DataFrame:
    """Write one run's rows as the part ``{column}={value}`` of a table and return them.

    A rerun replaces its own part only, also when it has no rows. The part is
    read back with the declared schema, since a part without rows may have no file.
    """
    part = f"{path}/{column}={value}"
    body = df.drop(column)
    body.write.mode("overwrite").parquet(part)
    return df.sparkSession.read.schema(body.schema).parquet(part)


def ensure_named_files(spark: SparkSession, path: str, names: list[str]) -> None:
    """Create an empty part for every expected file name that got no rows.

    Only file-system entries are created on the driver; no data passes
    through it. Used for outputs that must exist even when empty.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name in names:
        folder = jvm.org.apache.hadoop.fs.Path(f"{path}/file={name}")
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            fs.mkdirs(folder)
            fs.create(jvm.org.apache.hadoop.fs.Path(folder, "part-00000-empty.txt"), True).close()
