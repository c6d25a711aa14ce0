"""Telling most rows that a join would drop before they are moved for it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 64 bits each. The table of marks never has more rows, so it can be sent to every task.
WORDS = 1 << 20


def with_likely(rows: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` with the column ``likely``: true wherever ``key`` is in ``ids``, and in few other rows.

    ``key`` is a fingerprint (LONG) in both tables. With 64 million bits for the marks, a
    million ids let about one in 60 other rows through. An exact join has to follow.
    """
    word = F.pmod(F.shiftright(key, 6), F.lit(WORDS)).alias("word")
    bit = F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")
    marks = ids.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("marks"))
    found = rows.withColumn("word", word).join(F.broadcast(marks), "word", "left")
    return found.withColumn("likely", F.coalesce(F.col("marks").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "marks")
