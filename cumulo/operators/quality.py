"""Data-quality building blocks: declared rules, keys and arrival order.

Each check scans its table once. Rule violations are gathered per row into an
array and exploded; duplicate keys are found by counting keys (partially
aggregated before the shuffle) and joining the few repeated keys back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rule_violations(df: DataFrame, table: str, row_id: Column,
                    rules: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """One row per (row, broken rule): table_name, row_id, column_name, rule.

    ``rules`` holds (column name, rule name, condition that marks a break).
    """
    marks = F.array(*[F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
                      for col, rule, cond in rules])
    broken = F.filter(marks, lambda m: m.isNotNull())
    return (df.select(F.lit(table).alias("table_name"), row_id.cast("bigint").alias("row_id"),
                      F.explode(broken).alias("v"))
              .select("table_name", "row_id", "v.column_name", "v.rule"))


def not_null(col: str) -> tuple[str, str, Column]:
    return col, "not_null", F.col(col).isNull()


def max_length(col: str, limit: int) -> tuple[str, str, Column]:
    return col, "too_long", F.length(col) > limit


def min_length(col: str, limit: int) -> tuple[str, str, Column]:
    return col, "too_short", F.length(col) < limit


def repeated_keys(df: DataFrame, table: str, key_name: str, row_id: str,
                  keys: Sequence[str]) -> DataFrame:
    """Rows whose key value (no NULL component) is held by at least two rows."""
    keyed = df.select(F.col(row_id).cast("bigint").alias("row_id"), *keys).dropna(subset=list(keys))
    sizes = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"))
                  .where(F.col("group_size") > 1))
    return keyed.join(sizes, list(keys), "inner").select(
        F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), "row_id", "group_size")


def late_arrivals(df: DataFrame, key: str = "city_id", seq: str = "temperature_id",
                  ts: str = "date", block_size: int = 1 << 20) -> DataFrame:
    """Rows whose ``ts`` is before the latest ``ts`` of earlier rows (by ``seq``) of the same key.

    A running maximum per key over arrival order, computed as a two-level
    prefix scan so that no task has to hold all rows of a busy key: rows are
    cut into blocks of ``block_size`` consecutive sequence numbers; a window
    within each (key, block) gives the maximum before the row inside its
    block, and a window over the per-block maxima (one row per key and block)
    gives the maximum of all earlier blocks.
    """
    rows = df.select(key, seq, ts).withColumn("_block", F.floor(F.col(seq) / F.lit(block_size)))
    inside = Window.partitionBy(key, "_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_block", F.max(ts).over(inside))
    blocks = rows.groupBy(key, "_block").agg(F.max(ts).alias("_block_max"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(key, "_block", F.max("_block_max").over(earlier).alias("_earlier_blocks"))
    joined = rows.join(blocks, [key, "_block"], "inner")
    latest = F.greatest(F.col("_in_block"), F.col("_earlier_blocks"))
    return (joined.withColumn("latest_before", latest)
                  .where(F.col(ts) < F.col("latest_before"))
                  .select(seq, key, ts, "latest_before",
                          F.timestamp_diff("SECOND", F.col(ts), F.col("latest_before"))
                           .alias("lateness_seconds")))
