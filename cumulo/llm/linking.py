"""Joining up the linked members of groups, without writing down every linked pair.

A group holds texts (or sketches of them) that may be alike: those of a hash bucket, or
those connected over such buckets. Each task compares the members of a bounded block
and returns only links that join what was still apart, so a group of n members gives
at most n - 1 links, however many of its pairs are alike. No pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulo.llm.batches import TextBlock, Words, ranges, shingles, split_by, text_blocks, whole_groups
from cumulo.llm.components import connected_components
from cumulo.llm.membership import with_likely
from cumulo.llm.staging import keeps_last_table, stored

WHITE_SPACE = " \t\n\v\f\r"
SHINGLES_IN_PART = 1 << 18
# Members of a large group that stand in all of its parts, so that the parts join up.
SHARED = 32

# Takes a block's rows; returns a function that says which of some rows are like a given one.
Compare = Callable[[pa.Table], Callable[[int, np.ndarray], np.ndarray]]


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in order, and their number by text."""
    found, counts = shingles(Words(block, split_by(WHITE_SPACE)), size)
    ends = np.cumsum(counts)
    new = np.ones(len(found), bool)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        found[start:end].sort()
    new[1:] = found[1:] != found[:-1]
    new[(ends - counts)[counts > 0]] = True
    total = np.append(0, np.cumsum(new))
    return found[new], total[ends] - total[ends - counts]


def similar_texts(words: int, percent: int) -> Compare:
    """Compares the full shingle sets of the column ``text``: 100 * intersection >= percent * union."""
    def prepare(table: pa.Table):
        sets = [shingle_sets(block, words) for block in text_blocks(table.select(["text"]).to_batches(), "text")]
        found, sizes = (np.concatenate(x) for x in zip(*sets))
        names, places = np.unique(found, return_inverse=True)
        starts, marked = np.cumsum(sizes) - sizes, np.zeros(len(names), bool)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            out, size = np.zeros(len(others), bool), sizes[i]
            near = np.flatnonzero(100 * np.minimum(sizes[others], size) >= percent * np.maximum(sizes[others], size))
            if not len(near) or not size:
                return out
            chosen, own = others[near], places[starts[i] : starts[i] + size]
            marked[own] = True
            total = np.append(0, np.cumsum(marked[places[ranges(starts[chosen], sizes[chosen])]]))
            ends = np.cumsum(sizes[chosen])
            both = total[ends] - total[ends - sizes[chosen]]
            marked[own] = False
            out[near] = 100 * both >= percent * (size + sizes[chosen] - both)
            return out

        return alike

    return prepare


def _joining_links(batches: Iterator[pa.RecordBatch], compare: Compare) -> Iterator[pa.RecordBatch]:
    """Links within each block that join two components.

    A row is compared as one of the left (side 0), of the right (side 1), or with all others (side 2).
    """
    for table, edges in whole_groups(batches, "block"):
        names, found = table.column("class").to_numpy(), []
        for start, stop in zip(edges, edges[1:]):
            if stop - start < 2:
                continue
            side = table.column("side").slice(start, stop - start).to_numpy()
            label = np.unique(table.column("component").slice(start, stop - start).to_numpy(), return_inverse=True)[1]
            right, alike = side > 0, compare(table.slice(start, stop - start))
            for i in np.flatnonzero(side != 1).tolist():
                apart = right & (label != label[i])
                if side[i] == 2:
                    apart[:i] = False
                others = np.flatnonzero(apart)
                others = others[alike(i, others)] if len(others) else others
                if len(others):
                    joined, first = np.unique(label[others], return_index=True)
                    found += [(names[start + i], names[start + j]) for j in others[first]]
                    label[np.isin(label, joined)] = label[i]
        if found:
            yield pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})


def _links(blocks: DataFrame, contents: DataFrame, compare: Compare) -> DataFrame:
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = blocks.select("block", "class", "component", "side").join(contents, "class")
    dealt = filled.repartition(parts, "block").sortWithinPartitions("block")
    return stored(dealt.mapInArrow(lambda batches: _joining_links(batches, compare), "a long, b long"), "links")


@keeps_last_table
def joined_components(rows: DataFrame, contents: DataFrame, compare: Compare, part_weight: int) -> DataFrame:
    """The components of ``class`` under all links between members of the same ``group``.

    ``rows`` has ``group`` and ``class`` (LONG), and ``weight`` (what a row adds to the size
    of a block); ``contents`` has what ``compare`` reads of each class, once. It only
    moves to the blocks in which its class is compared. Returns ``node`` and ``component``
    for every class with a link.

    Groups above ``part_weight`` are cut into parts. First each part is joined up by
    itself, with ``SHARED`` members of the group in every part. Where that leaves a group
    in several components, all members outside the largest one then meet all others,
    part by part.
    """
    sizes = rows.groupBy("group").agg(F.ceil(F.sum("weight") / part_weight).alias("parts"), F.count("*").alias("members"))
    sizes = sizes.filter("members > 1")
    rows = stored(rows.join(sizes, "group"), "groups")
    hashed, one_of = F.xxhash64("class"), lambda count: F.pmod(F.xxhash64("class"), count)
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    shared = F.pmod(F.shiftright(hashed, 20), F.greatest(F.lit(1), F.floor(F.col("members") / SHARED))) == 0
    part = F.explode(F.when(shared, all_parts).otherwise(F.array(one_of(F.col("parts")))))
    whole = rows.withColumns({"part": part, "component": F.col("class"), "side": F.lit(2)})
    links = _links(_in_blocks(whole, "part"), contents, compare)
    known = connected_components(links)

    split = rows.filter("parts > 1")
    if split.isEmpty():
        return known
    placed = split.join(known.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    outside = (placed.groupBy("group", "component").agg(F.count("*").alias("count"), F.sum("weight").alias("weight"))
               .groupBy("group").agg(F.max_by("component", "count").alias("largest"), F.max("count").alias("inside"),
                                     F.sum("count").alias("all"), (F.sum("weight") - F.max_by("weight", "count")).alias("outer"))
               .filter("inside < all")
               .select("group", "largest", F.greatest(F.lit(1), F.ceil(F.col("outer") / part_weight)).alias("outer_parts")))
    placed = placed.join(outside, "group")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = (placed.filter("component <> largest").withColumn("i", one_of(F.col("outer_parts")))
            .withColumn("j", every("parts")).withColumn("side", F.lit(0)))
    right = placed.withColumn("j", one_of(F.col("parts"))).withColumn("i", every("outer_parts")).withColumn("side", F.lit(1))
    crossing = _links(_in_blocks(left.unionByName(right), "i", "j"), contents, compare)
    return connected_components(links.unionByName(crossing))


def _in_blocks(rows: DataFrame, *parts: str) -> DataFrame:
    return rows.withColumn("block", F.xxhash64("group", *parts))


def row_id(key: str, text: str) -> Column:
    """A number that tells rows apart by key and text."""
    return F.xxhash64(F.col(key), F.col(text))


def texts_of(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``class`` and ``text`` of the classes in ``members``, by ``id``. Few other texts are moved."""
    likely = with_likely(texts, members.select("id")).filter("likely").drop("likely")
    return likely.join(members.select("class", "id"), "id").dropDuplicates(["class"]).select("class", "text")


def with_groups(documents: DataFrame, key: str, text: str, sets: DataFrame, known: DataFrame) -> DataFrame:
    """Each row's ``key``, ``n_shingles`` and ``component_id``, the smallest key of its component.

    ``sets`` has the ``id`` (see ``row_id``), ``class`` and ``n_shingles`` of rows with words,
    ``known`` the component of each class that has a link.
    """
    found = (sets.select("id", "class", "n_shingles").dropDuplicates(["id"])
             .join(known.withColumnRenamed("node", "class"), "class", "left")
             .select("id", "n_shingles", F.coalesce("component", "class").alias("component")))
    rows = documents.select(F.col(key).alias("key"), row_id(key, text).alias("id"))
    joined = stored(rows.join(found, "id", "left"), "grouped")
    least = joined.filter("component is not null").groupBy("component").agg(F.min("key").alias("component_id"))
    return (joined.join(least, "component", "left")
            .select(F.col("key").alias(key), F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "key").alias("component_id")))
