"""Long strings that repeat anywhere in a corpus, found with a run-length index.

The index is a run-compressed Burrows-Wheeler transform of bounded order, kept as
a Spark table. Suffixes start at *anchors*: in every window of ``length`` bytes,
the ``ANCHOR``-byte string with the smallest fingerprint (the first of equals).
Equal windows have equal anchors at equal places, so anchors are enough to find
every repeat. Each anchor's suffix is read up to ``length`` bytes and carries the
text before it as its symbol; suffixes with the same context and symbol form a
*run*, and a run keeps its length and one sampled end. A repetitive corpus thus
shrinks to its distinct runs before anything is compared. Contexts are ordered by
fingerprint, not by letter: only equality matters here.

Matching statistics are then streamed: in a run of two or more, every string of
``length`` bytes repeats. A run of one can still share part of its strings with
other runs, but only if half of its context is shared; for such runs the statistic
is taken at each start, from the text at the sampled end.

The same index finds passages of a number of words: a text is then a sequence of
words instead of bytes, whatever white space is between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.llm.batches import TextBlock, Words, mix, part_hash, running_sum, signed, split_by, text_blocks, word_places
from cumulo.llm.staging import keeps_last_table, stored

ANCHOR = 64
ANCHOR_WORDS = 8
WORD_BYTES = split_by(" \t\n\v\f\r")


class _Sequences:
    """A block's texts as sequences of bytes or words, one after the other."""

    def __init__(self, block: TextBlock, words: bool):
        self.starts, self.ends = block.starts, block.ends
        if words:
            found = Words(block, WORD_BYTES, exact=True)
            self.starts, self.ends = found.first, found.first + found.counts
        self.total = running_sum(found.hashes) if words else block.running_sum()


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value in each window of ``width``, in linear time."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def _suffixes(batches: Iterator[pa.RecordBatch], length: int, words: bool) -> Iterator[pa.RecordBatch]:
    """A row for each anchor: the starts of its windows, its run and half contexts."""
    width = ANCHOR_WORDS if words else ANCHOR
    half = (length - width) // 2
    for block in text_blocks(batches, "text"):
        texts = _Sequences(block, words)
        total, size = texts.total, len(texts.total) - 1
        long = np.flatnonzero(texts.ends - texts.starts >= length)
        if not len(long):
            continue
        places = np.arange(size - width + 1)
        ranks = mix(part_hash(total, places, places + width))
        ranks = (ranks & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
        anchors = (_window_minimum(ranks, length - width + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = np.zeros(len(anchors) + 1, np.int32)
        inside[texts.starts[long]] += 1
        inside[texts.ends[long] - length + 1] -= 1
        starts = np.flatnonzero(np.cumsum(inside)[:-1])
        new = np.ones(len(starts), bool)
        new[1:] = (anchors[starts[1:]] != anchors[starts[:-1]]) | (np.diff(starts) != 1)
        first = starts[new]
        last = np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1])
        anchor = anchors[first]
        middle = anchor - half
        shape = (((last - first) << 32) | (anchor - first)).astype(np.uint64)
        run = mix(mix(part_hash(total, first, last + length)) ^ shape)
        left = mix(part_hash(total, np.maximum(middle, 0), anchor + width))
        right_end = np.minimum(middle + length, size)
        right = mix(part_hash(total, anchor, right_end) ^ np.uint64(1))
        row = np.searchsorted(texts.starts, first, "right") - 1
        yield pa.record_batch({
            "text_id": block.rows.column("text_id").take(pa.array(row)),
            "first": pa.array((first - texts.starts[row]).astype(np.int32)),
            "last": pa.array((last - texts.starts[row]).astype(np.int32)),
            "middle": pa.array((middle - texts.starts[row]).astype(np.int32)),
            "run": signed(run),
            "left": pa.array(left.view(np.int64), mask=first > middle),
            "right": pa.array(right.view(np.int64), mask=last < middle),
        })


def _strings(batches: Iterator[pa.RecordBatch], length: int, words: bool) -> Iterator[pa.RecordBatch]:
    """The fingerprint of the string at each start of the given ranges of starts."""
    for block in text_blocks(batches, "text"):
        texts = _Sequences(block, words)
        ranges = block.rows.column("ranges")
        row = np.repeat(np.arange(len(ranges)), ranges.value_lengths().to_numpy())
        first, last = (x.to_numpy() for x in ranges.flatten().flatten())
        counts = (last - first + 1).astype(np.int64)
        row = np.repeat(row, counts)
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        key = np.unique((row << 32) | at)
        row, at = key >> 32, key & 0xFFFFFFFF
        begin = texts.starts[row] + at
        yield pa.record_batch({
            "string": signed(mix(part_hash(texts.total, begin, begin + length))),
            "text_id": block.rows.column("text_id").take(pa.array(row)),
            "at": pa.array(at.astype(np.int32)),
        })


def run_length_index(texts: DataFrame, length: int, words: bool = False) -> tuple[DataFrame, DataFrame]:
    """The suffixes of ``texts`` (text_id, text) and their runs.

    A run has its length and the starts around one sampled end.
    """
    suffixes = stored(texts.mapInArrow(
        lambda batches: _suffixes(batches, length, words),
        "text_id long, first int, last int, middle int, run long, left long, right long"), "suffixes")
    sample = [F.first(name).alias(name) for name in ("text_id", "first", "last", "middle")]
    runs = suffixes.groupBy("run", "left", "right").agg(F.count("*").alias("run_length"), *sample)
    return suffixes, stored(runs, "runs")


@keeps_last_table
def repeated_spans(documents: DataFrame, text_id: Column, text: str = "text", length: int = 400,
                   words: bool = False) -> DataFrame:
    """Where strings of ``length`` bytes (or ``words``) stand that start anywhere else as well.

    Returns ``text_id`` and ``starts``, ranges of starts (first, last) of such
    strings, for the texts that have any.
    """
    texts = documents.select(text_id.alias("text_id"), F.col(text).alias("text"))
    suffixes, runs = run_length_index(texts.filter(F.octet_length("text") >= length), length, words)
    whole = suffixes.join(runs.filter("run_length > 1").select("run").distinct(), "run", "left_semi")

    halves = runs.select("text_id", F.explode(F.array(
        F.struct(F.col("left").alias("context"), "first", F.least("last", "middle").alias("last")),
        F.struct(F.col("right").alias("context"), F.greatest("first", "middle").alias("first"), "last"),
    )).alias("half")).select("text_id", "half.*").filter("context is not null")
    shared = halves.groupBy("context").count().filter("count > 1")
    ranges = (halves.join(shared, "context", "left_semi")
              .groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    open_texts = stored(texts.join(ranges, "text_id").select("text_id", "text", "ranges"), "open-texts")
    strings = open_texts.mapInArrow(lambda batches: _strings(batches, length, words), "string long, text_id long, at int")
    repeated = strings.join(strings.groupBy("string").count().filter("count > 1"), "string", "left_semi")

    starts = (whole.select("text_id", "first", "last")
              .unionByName(repeated.select("text_id", F.col("at").alias("first"), F.col("at").alias("last"))))
    return stored(starts.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("starts")), "starts")


def _cover(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges that may overlap or touch, as the fewest ranges that cover them."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > ends[:-1]
    return starts[new], ends[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType())]))
def _cut(texts: pa.Array, starts: pa.Array, length: pa.Array, passages: pa.Array, words: pa.Array,
         characters: pa.Array) -> pa.Array:
    kept, removed, spans = [], [], []
    for text, ranges, size, runs, count, whole in zip(texts, starts, length.to_pylist(), passages, words.to_pylist(),
                                                      characters.to_pylist()):
        data = (text.as_py() or "").encode()
        if not ranges.is_valid and not runs.is_valid:
            kept.append(data)
            removed.append(0)
            spans.append(0)
            continue
        begin = end = np.zeros(0, np.int64)
        if ranges.is_valid:
            first, last = (x.to_numpy().astype(np.int64) for x in ranges.values.flatten())
            begin, end = first, last + size
        if runs.is_valid:
            first, last = (x.to_numpy() for x in runs.values.flatten())
            word_starts, word_ends = word_places(np.frombuffer(data, np.uint8), WORD_BYTES)
            begin, end = np.append(begin, word_starts[first]), np.append(end, word_ends[last + count - 1])
        begin, end = _cover(begin, end)
        if whole:
            # A character goes only if all of its bytes do.
            inner = np.append((np.frombuffer(data, np.uint8) & 0xC0) == 0x80, False)
            begin = np.array([b + int(np.argmin(inner[b : b + 4])) for b in begin])
            end = np.array([e - int(np.argmin(inner[max(e - 3, 0) : e + 1][::-1])) for e in end])
        edges = [0, *np.column_stack([begin, end]).ravel().tolist(), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append(int((end - begin).sum()))
        spans.append(len(begin))
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
        ["kept", "n_removed", "n_spans"])


def without_repeats(documents: DataFrame, text: str = "text", length: int = 400,
                    whole_characters: bool = False, words: int | None = None) -> DataFrame:
    """Each document without the bytes of its repeated strings.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in the same document or another one, overlaps included.
    Matches never cross documents; all strings are judged on the input. With
    ``words`` (more than ``ANCHOR_WORDS``), passages of so many words go as well,
    however short they are, and whatever white space is between the words.

    Returns ``document`` (the whole input row), ``kept`` (the remaining bytes),
    ``n_removed`` and ``n_spans`` (maximal removed ranges). With
    ``whole_characters``, a character of which only a part is covered stays, so
    ``kept`` is valid UTF-8. A null text counts as empty. Repeated rows are
    copies of each other. Input columns may have any names.
    """
    text_id = F.xxhash64(F.struct("*"))
    spans = repeated_spans(documents, text_id, text, length)
    if words:
        passages = repeated_spans(documents, text_id, text, words, words=True).withColumnRenamed("starts", "passages")
        spans = spans.join(passages, "text_id", "full")
    else:
        spans = spans.withColumn("passages", F.lit(None).cast(spans.schema["starts"].dataType))
    rows = documents.select(F.struct("*").alias("document"), text_id.alias("text_id"))
    joined = rows.join(spans, "text_id", "left")
    cut = _cut(F.col("document").getField(text), "starts", F.lit(length), "passages", F.lit(words or 0),
               F.lit(whole_characters))
    return joined.select("document", cut.alias("cut")).select("document", "cut.*")
