"""Near-duplicate documents by MinHash, with odd sketches as the pair filter.

1. A document's set holds the fingerprints of its distinct word shingles. Documents
   with equal sets are one *class*, however many they are.
2. MinHash samples of each class are cut into bands; classes that agree on a band
   may be similar. The number of bands follows from the threshold, so that a pair
   at the threshold is missed with a probability below one in ten million.
3. A second set of MinHash samples, the smallest shingle of each of ``SAMPLES``
   hash ranges, is folded into an odd sketch: a bitmap in which each sample flips
   one bit. The bits in which two sketches differ count the samples in which the
   classes differ, which estimates high similarities well and costs one XOR.
4. Classes that close sketches connect are a *family*. Within it, links are confirmed
   on the full sets. Both steps return only links that join what was still apart, so
   no group is ever expanded into its pairs, and no pair that could change a component
   is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo.llm.batches import mix, signed, text_blocks
from cumulo.llm.linking import (SHINGLES_IN_PART, joined_components, row_id, shingle_sets, similar_texts,
                                texts_of, with_groups)
from cumulo.llm.staging import keeps_last_table, stored

BAND_ROWS = 5
SAMPLES = 1024
SKETCH_BITS = 2048
SKETCHES_IN_PART = 2000


def band_count(percent: int) -> int:
    """Bands that miss a pair at the threshold less than once in ten million."""
    return math.ceil(math.log(1e-7) / math.log(1 - (percent / 100) ** BAND_ROWS))


def _bit_limit(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Differing sketch bits of two sets at the threshold, given their summed sizes.

    The expected number plus five standard deviations, which come from the sampling
    and from bits that are flipped twice.
    """
    similarity = percent / 100
    union = sizes / (1 + similarity)
    samples = SAMPLES * -np.expm1(-union / SAMPLES)
    flips = -2 * np.expm1(-sizes / 2 / SAMPLES) * SAMPLES - 2 * similarity * samples
    kept = np.exp(-2 * flips / SKETCH_BITS)
    sampling = 4 * samples * similarity * (1 - similarity) * np.maximum(0, 1 - samples / union) * kept * kept
    folding = np.maximum(0, SKETCH_BITS / 4 * (1 - kept * kept) - flips * kept * kept)
    return SKETCH_BITS / 2 * (1 - kept) + 5 * np.sqrt(sampling + folding) + 2


def _signatures(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for block in text_blocks(batches, "text"):
        found, counts = shingle_sets(block, size)
        full = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[full]
        samples = np.zeros((len(factors), len(full)), np.uint64)
        if len(full):
            for sample, factor in zip(samples, factors):
                np.minimum.reduceat((found ^ (factor >> np.uint64(7))) * factor, starts, out=sample)
            sums = np.add.reduceat(found, starts)
        else:
            sums = np.zeros(0, np.uint64)
        keys = np.zeros((bands, len(full)), np.uint64)
        for band in range(bands):
            keys[band] = band
            for row in samples[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
                keys[band] = mix(keys[band] ^ row)
        row = np.repeat(np.arange(len(full)), counts[full])
        part = row * SAMPLES + (found >> np.uint64(64 - SAMPLES.bit_length() + 1)).astype(np.int64)
        least = np.ones(len(found), bool)
        least[1:] = part[1:] != part[:-1]
        places = (mix(found[least]) % np.uint64(SKETCH_BITS)).astype(np.int64) + row[least] * SKETCH_BITS
        flips = np.bincount(places, minlength=len(full) * SKETCH_BITS)
        sketch = np.packbits((flips & 1).astype(np.uint8)).view(np.int64)
        listed = lambda values, width: pa.ListArray.from_arrays(
            pa.array(np.arange(0, len(values) + 1, width, dtype=np.int32)), pa.array(values))
        yield pa.record_batch({
            "id": block.rows.column("id").take(pa.array(full)),
            "class": signed(mix(sums ^ counts[full].astype(np.uint64))),
            "n_shingles": pa.array(counts[full].astype(np.int64)),
            "bands": listed(keys.T.ravel().view(np.int64), bands),
            "sketch": listed(sketch, SKETCH_BITS // 64),
        })


def close_sketches(percent: int):
    """Compares the column ``sketch`` of sets of the given ``size``."""
    def prepare(table: pa.Table):
        size = table.column("size").to_numpy()
        sketches = table.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(size), -1)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            low, high = np.minimum(size[others], size[i]), np.maximum(size[others], size[i])
            out = 100 * low >= percent * high
            near = np.flatnonzero(out)
            bits = np.bitwise_count(sketches[others[near]] ^ sketches[i]).sum(axis=1, dtype=np.int32)
            out[near] = bits <= _bit_limit(low[near] + high[near], percent)
            return out

        return alike

    return prepare


@keeps_last_table
def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    Two documents are linked if ``100 * intersection >= percent * union`` of their
    sets of ``words``-word shingles, A to Z as a to z, words cut at ASCII white
    space. A shorter text's set holds its whole word sequence. Texts without words
    (or null) are linked with nothing.

    Returns a row for each input row: ``key``, ``n_shingles``, ``component_id``
    (the smallest key reachable over links, itself included) and ``kept``, true for
    the row that stands for its group. Rows that repeat a key are linked by their
    texts like any others; all rows of the smallest key are kept. A null key is
    never the smallest unless the group has no other.
    """
    texts, bands = documents.select(row_id(key, text).alias("id"), F.col(text).alias("text")), band_count(percent)
    sets = stored(texts.mapInArrow(
        lambda batches: _signatures(batches, words, bands),
        "id long, class long, n_shingles long, bands array<long>, sketch array<long>"), "signatures")
    one = sets.groupBy("class").agg(F.min("id").alias("id"))
    first = sets.join(one, ["class", "id"], "left_semi").dropDuplicates(["class"])
    families = joined_components(first.select("class", F.lit(1).alias("weight"), F.explode("bands").alias("group")),
                                 first.select("class", F.col("n_shingles").alias("size"), "sketch"),
                                 close_sketches(percent), SKETCHES_IN_PART)

    members = stored(families.select(F.col("node").alias("class"), F.col("component").alias("group")).join(
        first.select("class", "id", F.col("n_shingles").alias("weight")), "class"), "members")
    contents = texts_of(members, texts)
    known = joined_components(members, contents, similar_texts(words, percent), SHINGLES_IN_PART)
    return with_groups(documents, key, text, sets, known).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
