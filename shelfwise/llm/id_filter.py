"""A small filter over ids, so that long rows need not be shuffled to find a few of them.

The hashed ids set bits of a bitmap. It is kept as rows of 4 KiB, and its size depends on
``BITS`` alone, so it can always be broadcast. A row whose bit is not set is surely
not among the ids; the others still need a join on the id itself. With many more ids than
bits the filter lets most rows pass, and only the saving is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MiB in 2048 rows.
BITS = 1 << 26


def mark_possible(rows: DataFrame, ids: DataFrame, id_col: str, mark: str) -> DataFrame:
    """``rows`` with the boolean column ``mark``, false only if the row's id is not in ``ids``.

    ``ids`` has the column ``id``, of the type of ``id_col``. Null ids are hashed like others.
    """

    def position(column: str):
        return F.pmod(F.xxhash64(column), F.lit(BITS))

    bitmaps = (
        ids.select(position("id").alias("at"))
        .groupBy(F.bitmap_bucket_number("at").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_bitmap"))
    )
    bit = F.bitmap_bit_position(position(id_col)).cast("int")
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1
    placed = rows.withColumn("_bucket", F.bitmap_bucket_number(position(id_col)))
    joined = placed.join(F.broadcast(bitmaps), "_bucket", "left")
    return joined.withColumn(mark, F.coalesce(is_set, F.lit(False))).drop("_bucket", "_bitmap")
