"""Preparing a training corpus, from raw documents to packed sequences.

Each stage takes (spark, documents, folder) and returns a table; ``run`` writes each
result to the shared folder and hands it to the next stage. All stages but the last
return documents, with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulo.llm import decontamination, near_duplicates, packing, repeats, toxicity
from cumulo.llm.staging import keeps_last_table, stored


def _with_text(row: str, columns: list[str], text: Column) -> list[Column]:
    """The columns of a packed row, with another text and, if there is one, its ``n_chars``."""
    changed = {"text": text, "n_chars": F.length(text)}
    return [changed.get(name, F.col(row).getField(name)).alias(name) for name in columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model grades as clean."""
    model = toxicity.severity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    graded = docs.select(F.struct("*").alias("row"), toxicity.severity(F.col("text"), model).alias("found"))
    return graded.filter(~F.col("found.toxic")).select("row.*")


@keeps_last_table
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, of the smallest id there is.

    Ids may be missing or repeated, so rows are told apart by all they hold. Of equal
    rows with any words, one stays.
    """
    content = F.xxhash64(F.struct("*")).alias("content")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", content)
    found = near_duplicates.near_duplicates(docs.select(key.alias("key"), "text"), "key").select(
        "key.content", "n_shingles", "kept")
    # Equal contents are all kept or all not.
    marks = (found.filter("n_shingles > 0").groupBy("content").agg(F.first("kept").alias("kept"), F.count("*").alias("copies"))
             .filter("not kept or copies > 1").select("content", "kept"))
    rows = docs.select(F.struct("*").alias("row"), content).join(stored(marks, "copies"), "content", "left")
    once = rows.filter("kept").dropDuplicates(["content"])
    return rows.filter("kept is null").unionByName(once).select("row.*")


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings of 400 bytes, or of over 50 words, found elsewhere; emptied ones go."""
    cut = repeats.without_repeats(docs, whole_characters=True, words=51)
    left = cut.filter((F.col("n_removed") == 0) | F.col("kept").cast("string").rlike(r"\S"))
    text = F.when(F.col("n_removed") == 0, F.col("document.text")).otherwise(F.col("kept").cast("string"))
    return left.select(_with_text("document", docs.columns, text))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.benchmark_matches(docs, benchmark).filter("n_hit = 0").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 2,048 for training: a row for each piece of a document, with its ids."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
