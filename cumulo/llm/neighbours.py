"""Approximate nearest neighbours with a permutation index.

Every vector is represented by the order in which it sees a fixed set of pivots,
nearest first, and posted in the lists of its nearest ones. A query looks into the
lists of its own nearest pivots and ranks what it finds by the footrule distance (how
far the pivots stand from their places in its own order). The last of the best
candidates sets the query's reach: all vectors within it, and a margin more, are
compared themselves. So a large group of near copies, whose orders hardly differ, is
compared as a whole. Equal vectors are indexed once.

Places are kept in quarters of the order, as bits that say whether a pivot stands
beyond each quarter. The footrule distance of two orders is then the number of bits
in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo.llm.batches import whole_groups
from cumulo.llm.staging import stored

PIVOTS = 512
POSTED = 24
QUARTERS = 4
CANDIDATES = 200
MARGIN = 16
# Pivots that are closer than this cosine say the same, so others are taken first.
PIVOTS_APART = 0.7
PART_SIZE = 4000


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _spread(units: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the vectors, as far as possible none close to another."""
    closeness, chosen = np.full(len(units), -1.0), []
    for i in range(len(units)):
        if len(chosen) < count and closeness[i] < PIVOTS_APART:
            chosen.append(i)
            closeness = np.maximum(closeness, units @ units[i])
    others = np.setdiff1d(np.arange(len(units)), chosen)
    return units[np.append(np.array(chosen, np.int64), others)[:count]]


def _orders(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each vector's nearest pivots, and the places of all pivots as bits."""
    count = len(pivots)
    listed = lambda values: pa.ListArray.from_arrays(
        pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel()))
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            order = np.argsort(-_units(_matrix(part.column("vector"))) @ pivots.T, axis=1, kind="stable").astype(np.int32)
            places = np.zeros((len(part), -(-count // 64) * 64), np.int32)
            np.put_along_axis(places, order, np.arange(count, dtype=np.int32)[None], axis=1)
            bits = [np.packbits(places >= count * k / QUARTERS, axis=1) for k in range(1, QUARTERS)]
            yield pa.record_batch({"class": part.column("class"), "nearest": listed(order[:, :POSTED]),
                                   "places": listed(np.concatenate(bits, axis=1).view(np.int64))})


def _footrule(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of each query within each part of a pivot's list."""
    for table, edges in whole_groups(batches, "block"):
        names, asks = table.column("class").to_numpy(), table.column("asks").to_numpy()
        places = table.column("places").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(names), -1)
        found = []
        for start, stop in zip(edges, edges[1:]):
            posted = start + np.flatnonzero(~asks[start:stop])
            for query in start + np.flatnonzero(asks[start:stop]) if len(posted) else []:
                distance = np.bitwise_count(places[posted] ^ places[query]).sum(axis=1, dtype=np.int32)
                best = np.argpartition(distance, count)[:count] if len(distance) > count else np.arange(len(distance))
                found.append((np.full(len(best), names[query]), names[posted[best]], distance[best]))
        if found:
            query, other, distance = (np.concatenate(x) for x in zip(*found))
            yield pa.record_batch({"query": pa.array(query), "class": pa.array(other), "distance": pa.array(distance)})


def _closest(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The nearest vectors of each query within each block, of all that are in its reach."""
    for table, edges in whole_groups(batches, "block"):
        names, ids, reach = (table.column(c).to_numpy() for c in ("class", "id", "reach"))
        places = table.column("places").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(names), -1)
        units, found = _units(_matrix(table.column("vector"))), []
        for start, stop in zip(edges, edges[1:]):
            indexed = start + np.flatnonzero(reach[start:stop] < 0)
            block, orders = units[indexed], places[indexed]
            for query in start + np.flatnonzero(reach[start:stop] >= 0):
                near = np.flatnonzero(np.bitwise_count(orders ^ places[query]).sum(axis=1, dtype=np.int32) <= reach[query])
                scores = block[near] @ units[query]
                if len(near) > count:
                    best = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
                    best = best[np.lexsort((ids[indexed[near[best]]], -scores[best]))[:count]]
                    near, scores = near[best], scores[best]
                found.append((np.full(len(near), names[query]), names[indexed[near]], scores))
        if found:
            query, other, scores = (np.concatenate(x) for x in zip(*found))
            yield pa.record_batch({"query": pa.array(query), "class": pa.array(other), "score": pa.array(scores)})


def nearest_neighbours(vectors: DataFrame, every: int = 50, neighbours: int = 5, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The nearest other rows, by cosine, of each row whose key is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first and
    ties by the smaller key. Rows take no part if their key or vector is null, or the
    vector is zero, has null or infinite parts, or has another length than most.
    Repeated rows count once.
    At most ``PIVOTS`` vectors serve as pivots; every row is indexed.
    """
    spark = vectors.sparkSession
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")).filter(
        F.col("id").isNotNull() & F.forall("vector", usable) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if not usual:
        return spark.createDataFrame([], result)
    # Of equal vectors, no query can want more than the first few.
    order = F.expr("row_number() over (partition by class order by id)")
    rows = rows.filter(F.size("vector") == usual["size"]).withColumn(
        "class", F.xxhash64("vector")).dropDuplicates(["class", "id"])
    first = stored(rows.withColumn("place", order).filter(F.col("place") <= neighbours + 1), "vectors")
    classes = first.filter("place = 1").select("class", "id", "vector")
    asking = rows.filter(F.col("id") % every == 0).select("id", "class")

    sample = classes.orderBy(F.xxhash64("class")).limit(4 * PIVOTS).toArrow()
    pivots = _spread(_units(_matrix(sample.column("vector"))), PIVOTS)
    orders = stored(classes.mapInArrow(lambda b: _orders(b, pivots),
                                       "class long, nearest array<int>, places array<long>"), "orders")
    postings = orders.select("class", "places", F.explode("nearest").alias("pivot"))
    parts = postings.groupBy("pivot").count().select("pivot", F.ceil(F.col("count") / PART_SIZE).alias("parts"))
    postings = postings.join(parts, "pivot")
    # A query looks into every part of a long list.
    all_of = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    queries = postings.join(asking.select("class").distinct(), "class", "left_semi").withColumn("part", all_of(F.col("parts")))
    blocks = (postings.withColumn("part", F.pmod(F.xxhash64("class"), "parts")).withColumn("asks", F.lit(False))
              .unionByName(queries.withColumn("asks", F.lit(True)))
              .select(F.xxhash64("pivot", "part").alias("block"), "class", "places", "asks"))
    dealt = lambda df: df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").sortWithinPartitions("block")
    found = (dealt(blocks).mapInArrow(lambda b: _footrule(b, CANDIDATES), "query long, class long, distance int").distinct())
    best = F.expr("row_number() over (partition by query order by distance, class)")
    last = F.when(F.count("*") < CANDIDATES, F.lit(PIVOTS * QUARTERS)).otherwise(F.max("distance") + MARGIN)
    reach = stored(found.withColumn("place", best).filter(F.col("place") <= CANDIDATES)
                   .groupBy(F.col("query").alias("class")).agg(last.cast("int").alias("reach")), "reach")

    # Every part of the vectors meets every part of the queries.
    full = classes.join(orders.select("class", "places"), "class")
    parts, query_parts = (F.lit(-(-df.count() // PART_SIZE) or 1).cast("long") for df in (orders, reach))
    one_of = lambda count: F.pmod(F.xxhash64("class"), count)
    indexed = full.withColumns({"reach": F.lit(-1), "i": one_of(parts)}).withColumn("j", all_of(query_parts))
    queries = full.join(reach, "class").withColumn("j", one_of(query_parts)).withColumn("i", all_of(parts))
    blocks = indexed.unionByName(queries).select(F.xxhash64("i", "j").alias("block"), "class", "id", "places", "vector", "reach")
    scores = dealt(blocks).mapInArrow(lambda b: _closest(b, neighbours + 1), "query long, class long, score double")
    nearest = F.expr("row_number() over (partition by query order by score desc, id)")
    reached = (scores.join(first.select("class", "id"), "class").withColumn("place", nearest)
               .filter(F.col("place") <= neighbours + 1).select("query", "id", "score"))
    answers = (asking.withColumnsRenamed({"id": "query_id", "class": "query"}).join(reached, "query")
               .filter("id <> query_id")
               .withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, id)")))
    return answers.filter(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
