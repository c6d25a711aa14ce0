"""Clustering and word search against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np

from cumulo.llm import clustering, lexical_search


def plain_clusters(rows: list[tuple[int, list[int]]], count: int, rounds: int):
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [vector for _, vector in rows[:count]]
    squared = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [min((squared(v, c), i) for i, c in enumerate(centroids)) for _, v in rows]
    for _ in range(rounds):
        members = [[v for (_, v), (_, i) in zip(rows, assign()) if i == c] for c in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((key, i, d) for (key, _), (d, i) in zip(rows, assign())), centroids


def test_clusters_match_a_plain_version(spark):
    chance = np.random.default_rng(2)
    vectors = np.repeat(chance.normal(size=(6, 4)), 50, axis=0) + 0.3 * chance.normal(size=(300, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, [0.5] * 4) for i in range(300, 310)] + [(300, [0.5] * 4)]
    odd = [(900, None), (901, [1.0] * 3), (902, [1.0, None, 0.0, 0.0]), (903, [float("inf")] * 4), (904, [float("nan")] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    whole = [(key, [math.floor(1024 * x) for x in vector]) for key, vector in rows]
    for count, rounds in ((8, 10), (3, 4), (1, 2)):
        found, centroids = clustering.clusters(table.repartition(4), count, 4, rounds=rounds)
        expected, means = plain_clusters(whole, count, rounds)
        assert sorted(map(tuple, found.collect())) == expected and centroids.tolist() == means
    few, centroids = clustering.clusters(table.filter("vec_id < 2"), 8, 4)
    assert [r.distance for r in few.collect()] == [0, 0] and len(centroids) == 2
    assert clustering.clusters(table.limit(0), 8, 4)[0].count() == 0


def test_no_point_of_a_sphere_gets_nearer_than_its_bound():
    chance, shares = np.random.default_rng(0), []
    for _ in range(300):
        centre, start, step = 5 * chance.normal(size=(3, 6))
        end, radius = start + step * chance.choice([0.01, 0.2, 1]), chance.choice([0.1, 2, 6])
        points = chance.normal(size=(2000, 6))
        points = centre + radius * points / np.linalg.norm(points, axis=1)[:, None]
        gain = np.linalg.norm(points - start, axis=1) - np.linalg.norm(points - end, axis=1)
        bound = clustering.approach(centre, radius, start, end)
        assert gain.max() <= bound
        shares.append(bound / np.linalg.norm(end - start))
    assert np.mean(shares) < 0.5


def test_search_matches_a_scan_of_all_documents(spark):
    chance = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "l'eau", "x-9"]
    text = lambda n: " ".join(words[min(int(chance.expovariate(0.08)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(chance.randint(1, 80))) for i in range(400)] + [(400, None), (401, "..."), (402, "W1 " * 5000)]
    docs += [(500 + i, docs[7][1]) for i in range(12)]
    items = [(i, text(25)) for i in range(12)] + [(20, "W1 w1"), (21, None), (22, "-"), (23, "unseen"), (24, docs[7][1]), (24, docs[7][1])]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {key: Counter(split(t)) for key, t in docs}
    counts = {key: c for key, c in counts.items() if c}
    total, frequency = sum(c.total() for c in counts.values()), Counter(t for c in counts.values() for t in c)
    expected = []
    for item, query in dict(items).items():
        scores = []
        for key, c in counts.items():
            m, score = 100 - 90 + 90 * c.total() * len(counts) // total, 0
            for t in set(split(query)) & set(c):
                w = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * frequency[t] + 1)))
                score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            scores += [(-score, key)] if score else []
        expected += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:10])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, terms int")
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.ranked_documents(table.repartition(5), queries).collect())) == expected
    assert lexical_search.ranked_documents(table.limit(0), queries).count() == 0
    assert lexical_search.ranked_documents(table, queries.limit(0)).count() == 0
