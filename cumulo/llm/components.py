"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulo.llm.batches import mix
from cumulo.llm.staging import keeps_last_table, stored

EDGES_IN_TASK = 1 << 20


def _least_reachable(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
    """Each node of a task's edges with the first node it reaches over them, and that node's place in the turn's order."""
    ends = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
    if not ends:
        return
    a, b = (np.concatenate(x) for x in zip(*ends))
    nodes = np.append(a, b)
    order, first, places = np.unique(mix(nodes.view(np.uint64) + np.uint64(turn)).view(np.int64), return_index=True, return_inverse=True)
    nodes = nodes[first]
    x, y = places[: len(a)], places[len(a) :]
    least = np.arange(len(nodes))
    while (least[x] != least[y]).any():
        low = np.minimum(least[x], least[y])
        np.minimum.at(least, least[x], low)
        np.minimum.at(least, least[y], low)
        while (least[least] != least).any():
            least = least[least]
    yield pa.record_batch({"a": pa.array(nodes), "b": pa.array(nodes[least]), "place": pa.array(order[least])})


@keeps_last_table
def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has two LONG columns, ``a`` and ``b``, that name nodes by fingerprints or
    other numbers without order. Returns ``node`` and ``component``, a node that all
    nodes of a component share.

    In each round, every task joins up its own share of the edges, every node then
    merges into the first node that any task found for it, and only edges between
    merged nodes go on. Shares have at most about ``EDGES_IN_TASK`` edges, whatever
    components or busy nodes they belong to. Each round has a random order of nodes of
    its own: in a fixed one, a chain that follows it would lose one node a round.
    """
    merged = []
    while True:
        shares = edges.repartition(1 + edges.count() // EDGES_IN_TASK)
        joined = stored(shares.mapInArrow(partial(_least_reachable, turn=len(merged)), "a long, b long, place long"), "joined")
        into = stored(joined.groupBy("a").agg(F.min_by("b", "place").alias("into")).withColumnRenamed("a", "node"), "merges")
        merged.append(into)
        edges = stored(joined
                       .join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
                       .join(into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b", "left")
                       .select("x", F.coalesce("y", "b").alias("y")).filter("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return stored(reduce(_then, merged[1:], merged[0]).withColumnRenamed("into", "component"), "components")


def _then(first: DataFrame, second: DataFrame) -> DataFrame:
    following = second.select(F.col("node").alias("into"), F.col("into").alias("next"))
    return first.join(following, "into", "left").select("node", F.coalesce("next", "into").alias("into"))
