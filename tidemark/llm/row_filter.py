"""Rows told apart by a bitmap of fixed size, so that those no join can match need not be shuffled for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap and of each of its pieces: 8 MB in 2048 rows at most, whatever the number of keys.
SIZE, PIECE = 1 << 26, 1 << 15


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` (a hash) may be among ``keys``, and rows whose key certainly isn't.

    A row goes to the first part by mistake as often as the bitmap's bits are set, so the first part still needs its join. With far more
    keys than bits that is every row, and the join costs what it would without the bitmap.
    """
    place = F.pmod(F.col(key), F.lit(SIZE))
    pieces = (keys.select(F.floor(place / PIECE).alias("__piece"), (place % PIECE).alias("bit")).groupBy("__piece")
              .agg(F.bitmap_construct_agg("bit").alias("__marks")))
    bit = F.pmod(F.col(key), F.lit(PIECE))
    byte = F.conv(F.hex(F.expr(f"substring(__marks, cast(pmod({key}, {PIECE}) div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    flagged = (rows.withColumn("__piece", F.floor(place / PIECE)).join(F.broadcast(pieces), "__piece", "left")
               .withColumn("__marked", marked).drop("__piece", "__marks"))
    return flagged.where("__marked").drop("__marked"), flagged.where("not __marked").drop("__marked")
