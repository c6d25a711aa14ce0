"""Corpus jobs over a folder of tables: each takes (spark, folder).

``folder`` holds ``<table>.parquet`` for ``documents``, ``benchmark``, ``labels``,
``pages``, ``conversations`` and ``embeddings``. Tokenizer files are read from the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.llm import (chat, clustering, decontamination, lexical_search, near_duplicates, neighbours, packing,
                        repeats, resampling, set_join, token_counts, toxicity)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _bytes(text: str) -> Column:
    return F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes found elsewhere."""
    cut = repeats.without_repeats(_table(spark, folder, "documents"))
    return cut.select("document.doc_id", _bytes("document.text"),
                      "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups by three-word shingles at a similarity of 0.85."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2,048."""
    tokens = token_counts.token_count(F.col("text"), _tokenizer("word_bpe_49k.json"))
    counted = _table(spark, folder, "documents").select("doc_id", _bytes("text"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, by windows of ten words."""
    found = decontamination.benchmark_matches(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in as few sequences of 2,048 tokens as best fit finds."""
    return packing.packed(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much they resemble those labelled as good."""
    return resampling.resampled(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    documents = _table(spark, folder, "documents")
    model = toxicity.severity_model(documents, _table(spark, folder, "labels"))
    return documents.select("doc_id", toxicity.severity(F.col("text"), model).alias("found")).select("doc_id", "found.*")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations and sums up what can be read back from the output.

    The loss mask covers the texts of assistant turns. Digests are of the turns (role,
    line end, text, line end) and of all text under the mask, unescaped.
    """
    return chat.formatted_conversations(conversations).mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long, rewrites_history boolean")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = chat.read_marked(row["formatted"])
            loss = "".join(chat.unescape(row["formatted"][span["first"]:span["last"]])
                           for role, span in zip(row["roles"], row["spans"]) if role == "assistant")
            read = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append({
                "conv_id": row["conv_id"], "n_turns": len(turns), "turns_sha256": hashlib.sha256(read.encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(),
                "formatted_chars": len(row["formatted"]), "rewrites_history": row["rewrites_history"]})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by a Jaccard similarity of 0.9 or more of their three-word shingles."""
    return set_join.similar_groups(_table(spark, folder, "documents"), words=3, percent=90)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, with how tight they are."""
    found, centroids = clustering.clusters(_table(spark, folder, "embeddings"))
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    names = [(i, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()) for i, centroid in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(names, "cluster int, centroid_sha256 string")
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    return (found.join(F.broadcast(sums.join(digests, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return lexical_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
