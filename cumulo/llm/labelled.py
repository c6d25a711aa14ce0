"""A bounded sample of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Up to ``limit`` labelled documents (text, label), the same ones every time.

    Rows without a key or a label take no part; of a repeated label or text one counts.
    """
    chosen = (labels.select(F.col("doc_id").alias("key"), F.col(label).cast("int").alias("label"))
              .dropna().dropDuplicates(["key"]).orderBy(F.xxhash64("key"), "key").limit(limit))
    rows = documents.select(F.col("doc_id").alias("key"), "text")
    return rows.join(F.broadcast(chosen), "key").select("text", "label").dropDuplicates(["text"])
