"""Documents that contain passages of a benchmark, found with suffix arrays.

Each task sorts the word suffixes of its share of the training texts, one block of
a few megabytes (a *shard*) at a time, and looks every suffix of the benchmark up
by binary search. That gives all places where a window of benchmark words stands,
and the longest match. Suffixes whose first words begin no benchmark suffix can
match nothing and are left out of the sort. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.llm.batches import TextBlock, Words, mix, ranges, text_blocks
from cumulo.llm.staging import stored

BENCHMARK_BYTES = 2 << 20
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_FILTER_BITS = 22


def _contexts(words: Words, at: np.ndarray, width: int) -> np.ndarray:
    """The next ``width`` words of each place as one sortable string; texts end in zeros."""
    ends = np.repeat(words.first + words.counts, words.counts)
    padded = np.append(words.hashes | np.uint64(1), np.zeros(width, np.uint64))
    places = at[:, None] + np.arange(width)
    found = np.where(places < ends[at][:, None], padded[places], np.uint64(0))
    return np.ascontiguousarray(found.astype(">u8")).view(f"S{8 * width}").ravel()


def _starts(words: Words, width: int) -> np.ndarray:
    """A small fingerprint of the first ``width`` words of each suffix."""
    padded = np.append(words.hashes | np.uint64(1), np.zeros(width, np.uint64))
    total = np.zeros(len(words.hashes), np.uint64)
    for place in range(width):
        total = mix(total) + padded[place : place + len(total)]
    return (mix(total) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


class Benchmark:
    """The windows of benchmark items: all runs of ``window`` words, or a shorter item whole."""

    def __init__(self, item_ids: list, texts: list[str | None], window: int):
        self.window = window
        rows = pa.record_batch({"text": pa.array(texts, pa.large_string())})
        blocks = list(text_blocks([rows], "text", 1 << 62))
        self.windows = np.zeros(0, f"S{8 * window}")
        self.sizes = self.items = np.zeros(0, np.int64)
        self.names = [None if i is None else str(i) for i in item_ids]
        if not blocks:
            return
        words = Words(blocks[0], _WORD_BYTES)
        counts = np.where(words.counts >= window, words.counts - window + 1, np.minimum(words.counts, 1))
        at = ranges(words.first, counts)
        if not len(at):
            return
        self.windows = _contexts(words, at, window)
        self.sizes = np.repeat(np.minimum(words.counts, window), counts)
        self.items = np.repeat(np.arange(len(counts)), counts)
        self.prefix = min(3, int(self.sizes.min()))
        self.known = np.zeros(1 << _FILTER_BITS, bool)
        self.known[_starts(words, self.prefix)[at]] = True
        # Where the strings that begin with a shorter item end in the sort order.
        high = self.windows.astype(f"S{8 * window}").view(np.uint8).reshape(-1, 8 * window).copy()
        high[np.arange(8 * window) >= 8 * self.sizes[:, None]] = 0xFF
        self.highs = high.view(f"S{8 * window}").ravel()

    def matches(self, block: TextBlock) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of a shard, and each match as (place, window)."""
        words = Words(block, _WORD_BYTES)
        none = np.zeros(0, np.int64)
        if not len(self.windows) or not len(words.hashes):
            return words, none, none
        at = np.flatnonzero(self.known[_starts(words, self.prefix)])
        contexts = _contexts(words, at, self.window)
        order = np.argsort(contexts, kind="stable")
        suffixes = contexts[order]
        low = np.searchsorted(suffixes, self.windows, "left")
        counts = np.searchsorted(suffixes, self.highs, "right") - low
        return words, at[order[ranges(low, counts)]], np.repeat(np.arange(len(counts)), counts)


_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("first", T.ArrayType(T.IntegerType())), T.StructField("last", T.ArrayType(T.IntegerType()))])


def _find(benchmark: Benchmark, text: Column) -> Column:
    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        columns: list[list] = [[], [], [], []]
        for block in text_blocks([pa.record_batch({"text": texts})], "text"):
            words, at, window = benchmark.matches(block)
            row = np.searchsorted(words.first, at, "right") - 1
            order = np.lexsort((at, row))
            at, window, row = at[order], window[order], row[order]
            edges = np.searchsorted(row, np.arange(len(words.counts) + 1))
            for i, count in enumerate(words.counts.tolist()):
                part = slice(edges[i], edges[i + 1])
                first, last = at[part] - words.first[i], at[part] - words.first[i] + benchmark.sizes[window[part]]
                if len(first):
                    last = np.maximum.accumulate(last)
                    new = np.append(True, first[1:] > last[:-1])
                    first, last = first[new], last[np.append(np.flatnonzero(new)[1:] - 1, len(last) - 1)]
                columns[0].append(count)
                columns[1].append([benchmark.names[k] for k in np.unique(benchmark.items[window[part]])])
                columns[2].append(first.astype(np.int32))
                columns[3].append(last.astype(np.int32))
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.list_(pa.string())),
             *(pa.array(c, pa.list_(pa.int32())) for c in columns[2:])], ["n_words", "items", "first", "last"])

    return find(text)


def _covered(first: Column, last: Column) -> Column:
    """Words inside any of the ranges, which may overlap, and the longest run of them."""
    spans = F.array_sort(F.arrays_zip(first.alias("first"), last.alias("last")))
    state = lambda *values: F.struct(*(v.cast("long").alias(n) for n, v in zip(("begin", "end", "total", "longest"), values)))

    def step(done: Column, span: Column) -> Column:
        begin = F.when(span["first"] > done["end"], span["first"]).otherwise(done["begin"])
        end = F.greatest(done["end"], span["last"].cast("long"))
        added = F.greatest(F.lit(0).cast("long"), span["last"] - F.greatest(done["end"], span["first"].cast("long")))
        return state(begin, end, done["total"] + added, F.greatest(done["longest"], end - begin))

    return F.aggregate(spans, state(*[F.lit(0)] * 4), step)


def _blocks(benchmark: DataFrame, window: int) -> Iterator[Benchmark]:
    ids, texts, size = [], [], 0
    for item in benchmark.select("item_id", "text").toLocalIterator():
        length = len((item.text or "").encode())
        if ids and size + length > BENCHMARK_BYTES:
            yield Benchmark(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(item.item_id)
        texts.append(item.text)
        size += length
    yield Benchmark(ids, texts, window)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10) -> DataFrame:
    """Which benchmark items each document repeats word for word.

    Words are runs of digits, letters (A to Z as a to z) and any non-ASCII
    characters. A window is ``window`` words in a row of an item (``item_id``,
    ``text``), or all words of a shorter one; null and wordless items match nothing.

    Returns ``document`` (the whole input row, which may have any columns),
    ``n_words``, ``n_hit`` (words inside a match), ``items`` (the sorted ids, as
    strings, of items with a match; null ids are left out) and ``longest`` (words
    of the longest run of matches). The benchmark is gone through in blocks of at most
    ``BENCHMARK_BYTES`` of text, or of one item; no worker holds more than one.
    """
    rows = documents.select(F.struct("*").alias("document"))
    for block in _blocks(benchmark, window):
        found = F.array(_find(block, F.col("document").getField(text)))
        if "found" in rows.columns:
            rows = stored(rows, "matches").select("document", F.concat("found", found).alias("found"))
        else:
            rows = rows.select("document", found.alias("found"))
    joined = lambda name: F.flatten(F.col(f"found.{name}"))
    covered = _covered(joined("first"), joined("last"))
    return rows.select(
        "document", F.col("found")[0]["n_words"].alias("n_words"), covered["total"].alias("n_hit"),
        F.array_sort(F.array_distinct(F.array_compact(joined("items")))).alias("items"), covered["longest"].alias("longest"))
