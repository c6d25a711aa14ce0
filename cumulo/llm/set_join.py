"""Joining texts by the Jaccard similarity of their word shingles, with PartEnum signatures.

Sets are banded by size, so that similar sets are in the same or the next band. The
sizes of a band limit in how many shingles two similar sets can differ, say k. The
shingle domain is cut into (k + 1) / 2 parts, so similar sets differ in at most one
shingle in one of them. Each part is cut into three again, and each two of the three
make a signature: of the three, one at least is the same for both sets. Two thirds that
are empty say nothing, so sets that have such are partitioned anew, ``PARTITIONINGS``
times at most. A pair at the threshold is missed only if it has nothing but empty thirds
in common each time. Candidates are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cumulo.llm.batches import TextBlock, mix, ranges, signed, text_blocks
from cumulo.llm.components import connected_components
from cumulo.llm.linking import (SHINGLES_IN_PART, joined_components, row_id, shingle_sets, similar_texts,
                                texts_of, with_groups)
from cumulo.llm.staging import keeps_last_table, stored

PARTITIONINGS = 4
_THIRDS = ((0, 1), (0, 2), (1, 2))


def size_bands(largest: int, percent: int) -> np.ndarray:
    """The last size of each band; a set and one at the threshold are at most one band apart."""
    ends, start = [0], 1
    while ends[-1] <= largest:
        ends.append(100 * start // percent)
        start = ends[-1] + 1
    return np.array(ends[1:] + [100 * start // percent])


def part_signatures(values: np.ndarray, sizes: np.ndarray, band_end: np.ndarray, percent: int,
                    seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of sets, and the set of each.

    ``values`` has the sets one after the other, each in rising order, and ``band_end``
    the largest size that each may be compared with.
    """
    differing = 2 * (100 - percent) * band_end // (100 + percent)
    parts = (differing + 2) // 2
    spots = np.where(differing > 0, 3 * parts, 1)
    first = np.cumsum(spots) - spots
    row = np.repeat(np.arange(len(sizes)), sizes)
    spot = first[row] + (((values >> np.uint64(32)) * spots[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    total = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(seed + 1))))
    edges = np.searchsorted(spot, np.arange(spots.sum() + 1))
    sums, empty = total[edges[1:]] - total[edges[:-1]], edges[1:] == edges[:-1]

    name = mix(band_end.astype(np.uint64) * np.uint64(1 << 20) + np.uint64(seed + 1))
    whole = np.flatnonzero(differing == 0)
    found, owners = [mix(name[whole] ^ mix(sums[first[whole]]))], [whole]
    cut = np.flatnonzero(differing > 0)
    base, owner = ranges(np.zeros(len(cut), np.int64), parts[cut]), np.repeat(cut, parts[cut])
    thirds = (first[owner] + 3 * base)[:, None] + np.arange(3)
    unclear = np.zeros(len(sizes), bool)
    for number, (a, b) in enumerate(_THIRDS):
        a, b = thirds[:, a], thirds[:, b]
        some = ~(empty[a] & empty[b])
        unclear[owner[~some]] = True
        place = name[owner] + (3 * base + number).astype(np.uint64)
        found.append(mix(mix(mix(place) ^ sums[a]) + sums[b])[some])
        owners.append(owner[some])
    again = np.flatnonzero(unclear)
    if len(again) and seed + 1 < PARTITIONINGS:
        other = mix(values[ranges((np.cumsum(sizes) - sizes)[again], sizes[again])] ^ np.uint64(seed + 1))
        other = other[np.lexsort((other, np.repeat(np.arange(len(again)), sizes[again])))]
        more, whose = part_signatures(other, sizes[again], band_end[again], percent, seed + 1)
        found.append(more)
        owners.append(again[whose])
    return np.concatenate(found), np.concatenate(owners)


def _named_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The rows that have a set, the sets one after the other, their sizes and their names."""
    values, counts = shingle_sets(block, words)
    full = np.flatnonzero(counts)
    sizes = counts[full]
    sums = np.add.reduceat(values, np.cumsum(sizes) - sizes) if len(full) else values
    return full, values, sizes, mix(sums ^ sizes.astype(np.uint64))


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        full, _, sizes, names = _named_sets(block, words)
        yield pa.record_batch({"id": block.rows.column("id").take(pa.array(full)), "class": signed(names),
                               "n_shingles": pa.array(sizes.astype(np.int64))})


def _signatures(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The signatures of each text's set.

    Within a block, a signature is given once: later sets with the same one name the first
    set instead. So a large group of copies sends few rows to any one signature.
    """
    for block in text_blocks(batches, "text"):
        full, values, sizes, names = _named_sets(block, words)
        if not len(full):
            continue
        bands = size_bands(int(sizes.max()), percent)
        band = np.searchsorted(bands, sizes)
        found, owners = (np.concatenate(x) for x in zip(*(
            part_signatures(values, sizes, bands[band + step], percent) for step in (0, 1))))
        order = np.lexsort((owners, found))
        found, owners = found[order], owners[order]
        new = np.append(True, found[1:] != found[:-1])
        leader = owners[np.flatnonzero(new)[np.cumsum(new) - 1]]
        keys = np.where(new, found, names[leader])
        # Every set also has its own name as a key, by which later sets find it.
        keys, owners = np.append(keys, names), np.append(owners, np.arange(len(full)))
        order = np.lexsort((keys, owners))
        keys, owners = keys[order], owners[order]
        once = np.append(True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1]))
        keys, owners = keys[once], owners[once]
        edges = np.searchsorted(owners, np.arange(len(full) + 1)).astype(np.int32)
        yield pa.record_batch({"class": signed(names), "keys": pa.ListArray.from_arrays(pa.array(edges), signed(keys))})


@keeps_last_table
def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                   percent: int = 80) -> DataFrame:
    """Documents connected by links of a Jaccard similarity of at least ``percent``.

    A document's set holds its distinct runs of ``words`` words (cut at ASCII white
    space, A to Z as a to z), or its whole word sequence if it has fewer. Texts without
    words, or null, are linked with nothing.

    Returns a row for each input row: ``key``, ``n_shingles`` and ``component_id``, the
    smallest key reachable over links, itself included. Rows that repeat a key or a text
    are linked by their texts like any others; an empty table gives an empty result.
    """
    texts = documents.select(row_id(key, text).alias("id"), F.col(text).alias("text"))
    sets = stored(texts.mapInArrow(lambda batches: _sets(batches, words), "id long, class long, n_shingles long"), "sets")
    # Signatures take more room than the texts, so they are only made on their way to each other.
    signatures = texts.mapInArrow(lambda batches: _signatures(batches, words, percent), "class long, keys array<long>")
    # Sets that follow each other under a signature are candidates, and so is all they connect.
    before = F.lag("class").over(Window.partitionBy("key").orderBy("class"))
    candidates = (signatures.select("class", F.explode("keys").alias("key")).select(F.col("class").alias("a"), before.alias("b"))
                  .filter("a <> b").distinct())
    families = connected_components(stored(candidates, "candidates")).selectExpr("node as class", "component as group")

    one = stored(sets.join(families, "class").groupBy("class").agg(
        F.min(F.struct("id", "group", "n_shingles")).alias("one")).select("class", "one.*"), "members")
    members = one.select("group", "class", F.col("n_shingles").alias("weight"))
    contents = texts_of(one, texts)
    known = joined_components(members, contents, similar_texts(words, percent), SHINGLES_IN_PART)
    return with_groups(documents, key, text, sets, known)
