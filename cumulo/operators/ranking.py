"""Rankings, top-k and arg-max selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by_label(pairs: DataFrame, group: str, label: str, out: str) -> DataFrame:
    """Rank ``label`` alphabetically (binary order, NULL first) within ``group``.

    Equal labels share a rank; the next label skips (1, 1, 3). The input is
    already reduced to distinct pairs, so each window partition is small.
    """
    w = Window.partitionBy(group).orderBy(F.col(label).asc_nulls_first())
    return pairs.withColumn(out, F.rank().over(w))


def rank_by_count(counts: DataFrame, group: str, count_col: str, out: str) -> DataFrame:
    """Fractional rank by descending count within ``group``.

    Rows with equal count share the mean of their positions, so two rows tied
    at the top both get 1.5 and the ranks of n rows sum to n(n+1)/2.
    """
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc())
    ties = Window.partitionBy(group, count_col)
    return counts.withColumn(
        out, F.rank().over(w).cast("double") + (F.count(F.lit(1)).over(ties) - 1) / 2.0)


def top_row(df: DataFrame, metric: Column, tie_breakers: Sequence[Column]) -> DataFrame:
    """The single row with the largest ``metric``; missing values rank last.

    Planned as a distributed top-1 (each partition keeps its best row), so no
    task ever sorts the whole input.
    """
    return df.orderBy(metric.desc_nulls_last(), *tie_breakers).limit(1)


def first_argmax(df: DataFrame, metric: Column, tie_breakers: Sequence[Column]) -> DataFrame:
    """The first row holding the largest non-missing ``metric``.

    Rows whose metric is missing are skipped; if none remain there is no row.
    """
    return df.where(metric.isNotNull()).orderBy(metric.desc(), *tie_breakers).limit(1)


def top_per_group(df: DataFrame, group: Sequence[str], metric: Column,
                  tie_breakers: Sequence[Column]) -> DataFrame:
    """For each group, the row with the largest ``metric`` (missing last).

    Used on already-aggregated input (one row per city and day), so window
    partitions hold at most one row per city.
    """
    w = Window.partitionBy(*group).orderBy(metric.desc_nulls_last(), *tie_breakers)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
