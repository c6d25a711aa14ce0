"""Packing tokenised documents into training sequences of a fixed size.

Best fit in bulk: pieces are sorted by length, longest first, and every sweep gives
all pieces of one length to the smallest gaps that hold them. Pieces of one length
are interchangeable, and so are equal gaps, so a sweep matches whole classes: who
gets which gap is settled by rank within the class. Then the gaps are updated and
the next sweep follows. The classes number at most the sequence size, however many
documents there are; ranks and places are worked out on the executors.
"""

from __future__ import annotations

import bisect
import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cumulo.llm.batches import text_blocks
from cumulo.llm.staging import stored
from cumulo.llm.token_counts import byte_symbols

# How byte-level tokenizers cut a text before merging.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_level_encoding(definition: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level tokenizer file, special tokens included.

    It ranks merges by the id of what they make, so ids must rise in merge order.
    """
    tokenizer = json.loads(definition)
    vocabulary, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
    made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if any(a >= b for a, b in zip(made, made[1:])):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    byte = {symbol: value for value, symbol in enumerate(byte_symbols())}
    ranks = {bytes(map(byte.__getitem__, token)): number for token, number in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class TextIds:
    """Token ids of texts, as the tokenizer file gives them."""

    def __init__(self, definition: str):
        self.definition, self.encoding = definition, byte_level_encoding(definition)

    def of_text(self, text: str) -> np.ndarray:
        try:
            ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of about a million blanks is too much for the fast encoder's pattern
            ids = Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids
        return np.asarray(ids, "<u4")


_text_ids = lru_cache(maxsize=2)(TextIds)


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, size: int, end_id: int,
            with_ids: bool) -> Iterator[pa.RecordBatch]:
    encoder, end = _text_ids(definition), np.array([end_id], "<u4").tobytes()
    for block in text_blocks(batches, "text"):
        rows, columns = [], [[], [], [], [], []]
        for row, text in enumerate(block.rows.column("text")):
            ids = encoder.of_text(text.as_py() or "").tobytes() + end
            total = len(ids) // 4
            starts = [0, *range(total % size or size, total, size)]
            for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                part = ids[4 * start : 4 * stop]
                rows.append(row)
                for column, value in zip(columns, (piece, start, stop - start, zlib.crc32(part), part)):
                    column.append(value)
        out = {"key": block.rows.column("key").take(pa.array(rows, pa.int64())), "piece": pa.array(columns[0], pa.int32())}
        out |= {n: pa.array(c, pa.int64()) for n, c in zip(("start", "length", "ids_crc32"), columns[1:])}
        yield pa.record_batch(out | ({"ids": pa.array(columns[4], pa.binary())} if with_ids else {}))


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length in sequences of ``size``.

    Returns (length, first rank, last rank, sequence, offset): the piece of the
    first rank goes to that sequence, each following one to the next sequence.
    """
    places, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: (first sequence, number of sequences)
    sizes: list[int] = []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            k = bisect.bisect_left(sizes, length)
            if k < len(sizes):
                gap = sizes[k]
                sequence, free = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[k]
            else:
                gap, sequence = size, opened
                free = -(-left // (size // length))
                opened += free
            each = gap // length
            used = min(free, -(-left // each))
            rest = [(gap, sequence + used, free - used)]
            for layer in range(each):
                taken = min(used, left)
                if taken:
                    places.append((length, rank, rank + taken - 1, sequence, size - gap + layer * length))
                rest.append((gap - layer * length, sequence + taken, used - taken))
                used, rank, left = taken, rank + taken, left - taken
            rest.append((gap - each * length, sequence, used))
            for gap_left, start, number in rest:
                if gap_left and number:
                    if gap_left not in gaps:
                        bisect.insort(sizes, gap_left)
                    gaps.setdefault(gap_left, []).append((start, number))
    return places


def packed(documents: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", size: int = 2048,
           end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenised documents in sequences of at most ``size`` ids.

    A document is its ids followed by ``end_id``; a null text counts as empty. Only
    longer ones are cut, into pieces of ``size``, of which the first may be shorter.

    Returns a row for each piece: ``key``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``; with ``with_ids`` also ``ids``, as little-endian 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = (f"key {rows.schema['key'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
              + ", ids binary" * with_ids)
    pieces = stored(rows.mapInArrow(lambda b: _pieces(b, definition, size, end_id, with_ids), schema)
                    .withColumn("number", F.monotonically_increasing_id()), "pieces")
    # The ids stay behind until every piece has its place.
    ids, pieces = pieces.select("number", "ids") if with_ids else None, pieces.drop("ids")

    # A piece's rank among those of its length: within a share of them, after all earlier shares.
    spark = documents.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(shares)))
    counts = pieces.groupBy("length", "share").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("key", "piece", "ids_crc32"))
    ranked = (pieces.withColumn("within", within)
              .join(counts.select("length", "share", before.alias("before")), ["length", "share"])
              .withColumn("rank", F.col("before") + F.col("within") - 1))

    totals = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(best_fit(totals, size) or [(0, 0, 0, 0, 0)],
                                   "length long, low long, high long, sequence long, offset long")
    joined = ranked.join(places, "length").filter("rank between low and high")
    if with_ids:
        joined = joined.join(ids, "number")
    return joined.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
                         (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset",
                         *["ids"] * with_ids)
