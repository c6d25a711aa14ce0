"""Groups of similar texts against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cumulo.llm import near_duplicates, set_join
from cumulo.llm.linking import joined_components, similar_texts

WORDS = [a + b for a in "ba de fi go lu me".split() for b in "ra so ti nu pe é".split()]


def changed(words: list[str], edits: int, seed: int) -> list[str]:
    words, chance = list(words), random.Random(seed)
    for place in chance.sample(range(len(words)), edits):
        words[place] = chance.choice(WORDS) + str(seed)
    return words


def components(texts: list[str | None], size: int, percent: int) -> list[tuple[int, int]]:
    """The number of shingles and the smallest linked row of each text, by comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    least = list(range(len(texts)))
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if (both := len(sets[a] & sets[b])) and 100 * both >= percent * len(sets[a] | sets[b])]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return [(len(s), c) for s, c in zip(sets, least)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Families with few and many changed words, of which some are just under the threshold."""
    out = ["", None, "one", "One", "one two", " \n\t", "a a a a a a a", "a a a a"]
    for family in range(12):
        base = random.Random(family).choices(WORDS, k=(9, 20, 60, 150, 400, 1200)[family % 6])
        out += [" ".join(changed(base, len(base) * i // 250 % len(base), 100 * family + i)) for i in range(12)]
    base = random.Random(99).choices(WORDS, k=120)
    out += [" ".join(changed(base, 3 + i % 2, i)) for i in range(150)]
    return out + out[8:30]


@pytest.mark.parametrize("find", [set_join.similar_groups, near_duplicates.near_duplicates])
@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, texts, find, words, percent):
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, class int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find(rows.repartition(4), words=words, percent=percent).collect()}
    assert found == dict(enumerate(components(texts, words, percent)))


def test_groups_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (1, "x y z"), (3, "x y z"), (4, None)],
                                 "doc_id long, text string")
    for find in (set_join.similar_groups, near_duplicates.near_duplicates):
        found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in find(rows, words=3, percent=90).collect()), key=str)
        assert found == [(1, 1, 1), (1, 2, 1), (1, 2, 1), (3, 1, 1), (4, 0, 4), (None, 2, 1)]
        assert find(rows.limit(0)).count() == 0


def test_large_groups_are_joined_part_by_part(spark):
    """One group of many parts: a chain of texts, each like the next only, and lone texts."""
    base = [f"w{i}" for i in range(700)]
    texts = [" ".join(base[i : i + 100]) for i in range(0, 600, 4)] + [" ".join(f"v{j}" for j in range(i, i + 90)) for i in range(0, 900, 30)]
    rows = spark.createDataFrame([(7, i, 100, t) for i, t in enumerate(texts)], "group long, class long, weight long, text string")
    found = joined_components(rows.drop("text"), rows.select("class", "text"), similar_texts(3, 90), 1000)
    known = {r.node: r.component for r in found.collect()}
    assert sorted(known) == list(range(150)) and len(set(known.values())) == 1


def test_signatures_are_shared_by_all_similar_sets():
    chance = np.random.default_rng(0)
    for percent in (80, 90):
        for _ in range(500):
            values = chance.integers(0, 2**63, size=chance.integers(1, 120), dtype=np.uint64) * np.uint64(2)
            cut, new = chance.integers(0, len(values) // 8 + 1), chance.integers(0, len(values) // 8 + 1)
            sets = [np.unique(values), np.unique(np.append(values[cut:], chance.integers(0, 2**63, size=new, dtype=np.uint64)))]
            both, sizes = len(np.intersect1d(*sets)), np.array([len(s) for s in sets])
            if 100 * both < percent * (sizes.sum() - both):
                continue
            ends = set_join.size_bands(int(sizes.max()), percent)
            found = [set_join.part_signatures(np.concatenate(sets), sizes, ends[np.searchsorted(ends, sizes) + step], percent)
                     for step in (0, 1)]
            of = [np.concatenate([names[owners == i] for names, owners in found]) for i in (0, 1)]
            assert len(np.intersect1d(*of))
