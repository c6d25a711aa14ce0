"""Consecutive ids in a total order, computed without a single-task window.

A global ``row_number()`` puts every row through one task. Instead the rows
are range-partitioned and sorted by the order (balanced by sampling, so a hot
key does not pile up in one partition), each partition's size is counted,
and a row's id is ``start + rows in earlier partitions + its position in its
own partition``. The only single-task step is a running sum over one row per
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulo.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], start: int, id_col: str,
                keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order (add tie-breakers) for the ids to be the
    same on every run and under every partitioning. The sorted rows are
    checkpointed to the shared checkpoint folder, so both the count and the
    numbering read the same rows and a lost executor does not recompute them
    differently. Only the columns ``keep`` (default: all) go on after the sort.
    """
    staged = materialize(df.orderBy(*order).select(*(keep or df.columns), F.monotonically_increasing_id().alias("_mid")))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    counts = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort: bounded by the partition count.
    numbered = staged.join(F.broadcast(offsets), part == F.col("_part"), "inner")
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (numbered.withColumn(id_col, (F.lit(start).cast("bigint") + F.col("_offset") + position + 1)
                                .cast("bigint"))
                    .drop("_mid", "_part", "_offset"))


def max_id(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table).

    A single aggregate over one column.
    """
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The rows go to the shared checkpoint folder, so a lost executor re-reads
    them instead of recomputing (possibly differently ordered) input. The
    frame is cached while the checkpoint is written, so it is computed once.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        # Use the shared folder the session names; never a local default.
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
