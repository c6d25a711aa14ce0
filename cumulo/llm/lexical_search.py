"""Ranked word search over all documents, with MaxScore bounds from pairs of terms.

The best documents of a query cannot be missing its weighty terms: once ten documents
are known, a new one that has only light terms stays below them. How many terms are
that light follows from the highest impact of each term in any document. Two terms
rarely reach their highest impacts in the same document, so an index of term pairs
stores the highest impact that they have together. Bounds made of pairs are lower, so
more documents are skipped without being scored.

1. One pass over the texts keeps, for each document, its length and how often it has each
   term of the queries. Document frequencies are summed from that.
2. The index: the highest impact of each term, and of neighbouring terms of a query.
3. Each task goes through its documents with the ten best so far of every query; the
   results of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulo.llm.batches import TextBlock, Words, text_blocks
from cumulo.llm.staging import stored

# Queries are searched together until they have so many words.
WORDS_IN_BLOCK = 20_000
_CELLS = 1 << 21
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The length of each text that has a term, and its terms of the vocabulary with their counts."""
    for block in text_blocks(batches, "text"):
        words = Words(block, _WORD_BYTES)
        place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        used = np.flatnonzero(vocabulary[place] == words.hashes)
        row = np.searchsorted(words.first, used, "right") - 1
        found, counts = np.unique(row * len(vocabulary) + place[used], return_counts=True)
        edges = np.searchsorted(found, np.arange(len(words.counts) + 1) * len(vocabulary)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(x.astype(np.int32))) for x in (found % len(vocabulary), counts)]
        rows = pa.record_batch({"id": block.rows.column("id"), "length": pa.array(words.counts.astype(np.int64)),
                                "terms": lists[0], "counts": lists[1]})
        yield rows.filter(pa.array(words.counts > 0))


def _frequencies(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, np.int64)
    for batch in batches:
        total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
    some = np.flatnonzero(total)
    yield pa.record_batch({"term": pa.array(some.astype(np.int32)), "documents": pa.array(total[some])})


@dataclass
class Scoring:
    """What a term adds to a document's score: its weight times a share that grows with its count."""

    documents: int
    words: int
    weights: np.ndarray

    @classmethod
    def of(cls, documents: int, words: int, frequencies: np.ndarray) -> Scoring:
        weigh = lambda found: math.floor(1000 * math.log((2 * documents + 2) / (2 * found + 1)))
        return cls(documents, words, np.array([weigh(found) for found in frequencies.tolist()], np.int64))

    def impacts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Document ids, and the impact of every term (column) in each document (row), some rows at a time."""
        size, most = len(self.weights), max(1, _CELLS // len(self.weights))
        for batch in batches:
            for start in range(0, len(batch), most):
                part = batch.slice(start, most)
                terms, counts = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
                spread = 10 + 90 * part.column("length").to_numpy() * self.documents // self.words
                row = np.repeat(np.arange(len(part)), part.column("terms").value_lengths().to_numpy())
                table = np.zeros((len(part), size), np.int64)
                table[row, terms] = self.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread[row]))
                yield part.column("id"), table


def _highest(batches: Iterator[pa.RecordBatch], scoring: Scoring, pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The highest impact of each term, then the highest joint impact of each pair."""
    terms, joint = np.zeros(len(scoring.weights), np.int64), np.zeros(len(pairs), np.int64)
    for _, table in scoring.impacts(batches):
        terms = np.maximum(terms, table.max(axis=0))
        columns = np.ascontiguousarray(table.T)
        for start in range(0, len(pairs), 256):
            some = slice(start, start + 256)
            joint[some] = np.maximum(joint[some], (columns[pairs[some, 0]] + columns[pairs[some, 1]]).max(axis=1))
    values = np.append(terms, joint)
    yield pa.record_batch({"entry": pa.array(np.arange(len(values), dtype=np.int32)), "impact": pa.array(values)})


def prefix_bounds(terms: np.ndarray, single: np.ndarray, joint: dict[tuple[int, int], int]) -> np.ndarray:
    """The most that the first 0, 1, 2, ... terms can add together, two by two where possible."""
    bounds = [0]
    for i, term in enumerate(terms.tolist()):
        if i % 2:
            bounds.append(bounds[i - 1] + joint[terms[i - 1], term])
        else:
            bounds.append(bounds[i] + int(single[term]))
    return np.maximum.accumulate(np.array(bounds))


def _best(batches: Iterator[pa.RecordBatch], scoring: Scoring, queries: list[np.ndarray], bounds: list[np.ndarray],
          count: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query among a task's documents."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    for ids, table in scoring.impacts(batches):
        ids = ids.to_numpy()
        for q, (terms, bound) in enumerate(zip(queries, bounds)):
            scores, names = best[q]
            least = scores[-1] if len(scores) == count else 1
            # Documents with none but the first, light terms stay below the least of the best.
            light = int(np.searchsorted(bound, least, "left")) - 1
            if light == len(terms):
                continue
            partial = table[:, terms[light:]].sum(axis=1)
            rows = np.flatnonzero((partial > 0) & (partial + bound[light] >= least))
            if light and len(rows):
                partial = partial[rows] + table[np.ix_(rows, terms[:light])].sum(axis=1)
            else:
                partial = partial[rows]
            reached = partial >= least
            if reached.any():
                scores, names = np.append(scores, partial[reached]), np.append(names, ids[rows[reached]])
                order = np.lexsort((names, -scores))[:count]
                best[q] = scores[order], names[order]
    sizes = [len(scores) for scores, _ in best]
    yield pa.record_batch({"query": pa.array(np.repeat(np.arange(len(queries), dtype=np.int32), sizes)),
                           "doc_id": pa.array(np.concatenate([names for _, names in best])),
                           "score": pa.array(np.concatenate([scores for scores, _ in best]))})


def _search(texts: DataFrame, queries: list[str], count: int) -> DataFrame:
    """The best documents (query, doc_id, score) of a block of queries, given by place."""
    rows = pa.record_batch({"text": pa.array(queries, pa.large_string())})
    words = Words(TextBlock(rows, pc.fill_null(rows.column("text"), "")), _WORD_BYTES)
    vocabulary = np.unique(words.hashes)
    result = "query int, doc_id long, score long"
    if not len(vocabulary):
        return texts.sparkSession.createDataFrame([], result)
    counted = stored(texts.mapInArrow(lambda batches: _counted(batches, vocabulary),
                                      "id long, length long, terms array<int>, counts array<int>"), "terms")
    frequencies = np.zeros(len(vocabulary), np.int64)
    for row in (counted.select("terms").mapInArrow(lambda batches: _frequencies(batches, len(vocabulary)), "term int, documents long")
                .groupBy("term").agg(F.sum("documents").alias("documents")).collect()):
        frequencies[row.term] = row.documents
    total = counted.agg(F.count("*").alias("documents"), F.sum("length").alias("words")).first()
    if not total.documents:
        return texts.sparkSession.createDataFrame([], result)
    scoring = Scoring.of(total.documents, total.words, frequencies)

    # Light terms first, without those that no document has.
    sought = []
    for first, length in zip(words.first.tolist(), words.counts.tolist()):
        terms = np.unique(np.searchsorted(vocabulary, words.hashes[first : first + length]))
        terms = terms[frequencies[terms] > 0]
        sought.append(terms[np.argsort(scoring.weights[terms], kind="stable")])
    pairs = sorted({(a, b) for terms in sought for a, b in zip(terms[::2].tolist(), terms[1::2].tolist())})
    ends = np.array(pairs, np.int64).reshape(-1, 2)
    highest = np.zeros(len(vocabulary) + len(pairs), np.int64)
    for row in (counted.mapInArrow(lambda batches: _highest(batches, scoring, ends), "entry int, impact long")
                .groupBy("entry").agg(F.max("impact").alias("impact")).collect()):
        highest[row.entry] = row.impact
    joint = dict(zip(pairs, highest[len(vocabulary) :].tolist()))
    bounds = [prefix_bounds(terms, highest, joint) for terms in sought]
    named = counted.filter("id is not null")
    return named.mapInArrow(lambda batches: _best(batches, scoring, sought, bounds, count), result)


def ranked_documents(documents: DataFrame, queries: DataFrame, count: int = 10, key: str = "doc_id", text: str = "text",
                     query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``count`` best documents of each query, from all documents.

    Terms are runs of digits, letters (A to Z as a to z) and any non-ASCII characters.
    With N documents that have a term, L terms in all, df documents that have a term and
    n terms in a document, a term that it has tf times adds
    ``w * ((1000000000 * tf) div (1000 * tf + 8 * m))`` to its score, once for each query,
    where ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 10 + (90 * n * N) div L``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, highest first and
    equal scores by the smaller id; scores of 0 are left out. Null and wordless texts and
    queries find nothing. A document without an id counts in the statistics only; rows that
    repeat an id are ranked one by one. Equal query rows are answered once.

    Queries are read by the driver in blocks of ``WORDS_IN_BLOCK`` words; each block is
    searched in all documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("item_id"), F.col(query_text).alias("text")).distinct()
    found, block, words = [], [], 0

    def search() -> None:
        names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(block)],
                                      f"query int, item_id {asked.schema['item_id'].dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = _search(texts, [row.text for row in block], count).withColumn("rank", F.row_number().over(best))
        found.append(ranked.filter(F.col("rank") <= count).join(names, "query").select("item_id", "rank", "doc_id", "score"))

    for row in asked.toLocalIterator():
        size = len((row.text or "").split())
        if block and words + size > WORDS_IN_BLOCK:
            search()
            block, words = [], 0
        block.append(row)
        words += size
    if block or not found:
        search()
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
