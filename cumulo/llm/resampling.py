"""Choosing documents that resemble a target set, by importance resampling.

Two generative models describe the target texts and all texts: each is a bag of
words and word pairs, hashed into ``BUCKETS``. A document's weight is the ratio of
its probabilities under the two. Adding Gumbel noise to the logarithm of the weights
and keeping the largest sums draws a sample without replacement by these weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.llm.batches import TextBlock, Words, mix, split_by, text_blocks
from cumulo.llm.labelled import labelled_sample
from cumulo.llm.staging import stored

BUCKETS = 1 << 16
TARGET_DOCUMENTS = 20_000


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each text's words and word pairs, and the text of each."""
    words = Words(block, split_by(" \t\n\v\f\r"))
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    pairs = np.flatnonzero(row[1:] == row[:-1])
    hashes = np.append(words.hashes, mix(words.hashes[pairs] * np.uint64(3) + words.hashes[pairs + 1]))
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64), np.append(row, row[pairs])


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for block in text_blocks(batches, "text"):
        total += np.bincount(_features(block)[0], minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.record_batch({"bucket": pa.array(used.astype(np.int32)), "count": pa.array(total[used])})


def hashed_model(texts: DataFrame) -> np.ndarray:
    """Logarithms of the share of each bucket in all texts, smoothed by one count each."""
    counts = (texts.select("text").mapInArrow(_bucket_counts, "bucket int, count long")
              .groupBy("bucket").agg(F.sum("count").alias("count")).toPandas())
    total = np.ones(BUCKETS)
    total[counts["bucket"]] += counts["count"]
    return np.log(total / total.sum())


def log_weight(text: Column, target: np.ndarray, raw: np.ndarray) -> Column:
    """The logarithm of a text's probability under ``target`` against ``raw``; 0 without words."""
    ratio = (target - raw).astype(np.float32)

    @F.arrow_udf(T.DoubleType())
    def weigh(texts: pa.Array) -> pa.Array:
        weights = [np.zeros(0)]
        for block in text_blocks([pa.record_batch({"text": texts})], "text"):
            buckets, row = _features(block)
            weights.append(np.bincount(row, ratio[buckets], minlength=len(block.starts)))
        return pa.array(np.concatenate(weights))

    return weigh(text)


def nth_largest(values: DataFrame, n: int) -> float:
    """The ``n``-th largest of a column ``value``, exactly, by narrowing histograms."""
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        width = (high - low) / 1024
        part = F.least(F.lit(1023), F.floor((F.col("value") - low) / width)) if width else F.lit(0)
        inside = values.filter(F.col("value").between(low, high))
        rows = inside.groupBy(part.alias("part")).agg(
            F.count("*").alias("count"), F.min("value").alias("low"), F.max("value").alias("high")).orderBy(F.desc("part")).collect()
        for row in rows:
            if n <= row["count"]:
                break
            n -= row["count"]
        low, high = row["low"], row["high"]
    return low


def resampled(documents: DataFrame, labels: DataFrame, label: str = "quality", share: float | None = None,
              seed: int = 0) -> DataFrame:
    """Marks the documents that a draw by similarity to well-labelled ones keeps.

    The target is what ``labels`` gives a 1, from at most ``TARGET_DOCUMENTS``
    labelled documents; the model of the raw text covers every document. ``share``
    of all rows is kept, by default the share of 1 among the labels.

    Returns ``doc_id``, ``log_weight``, ``draw`` (with noise) and ``kept``. Noise
    depends on ``doc_id`` and ``seed`` alone, so a repeated run keeps the same rows
    and equal rows stay together. Null and wordless texts weigh as much as the
    average text (0). Without any label nothing is known and every row is kept.
    """
    sample = labelled_sample(documents, labels, label, TARGET_DOCUMENTS).cache()
    known, good = sample.agg(F.count("*"), F.sum("label")).first()
    share = share if share is not None else (good / known if known else 1.0)
    weight = log_weight(F.col("text"), hashed_model(sample.filter("label = 1")), hashed_model(documents))
    sample.unpersist()
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rows = stored(documents.select("doc_id", weight.alias("log_weight"))
                  .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    count = round(share * rows.count())
    least = nth_largest(rows.select(F.col("draw").alias("value")), count) if count else float("inf")
    return rows.withColumn("kept", F.col("draw") >= least)
