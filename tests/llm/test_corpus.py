"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cumulo.llm import (chat, components, decontamination, near_duplicates, neighbours, packing, repeats,
                        resampling, set_join, token_counts, toxicity)
from cumulo.llm.components import connected_components
from cumulo.llm.staging import stored
from cumulo.session import checkpoint_root

WORDS = "alpha beta gamma delta épsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau".split()


def passage(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, shared passages, empty, null, short and very long texts, a repeated row."""
    base = passage(1, 200)
    texts = [base, base, base.replace("alpha", "omega", 2), passage(2, 90) + " " + passage(3, 120),
             passage(4, 50) + " " + passage(3, 120), "", None, "one", "one two", "ab" * 600, passage(5, 30_000), " \n\t"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, starts string").repartition(3)


def test_repeated_strings_match_brute_force(documents):
    length, rows = 400, documents.collect()
    texts = [(r.text or "").encode() for r in rows]
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = []
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        hit = np.cumsum(gone)[:-1] > 0
        expected.append((row.doc_id, bytes(b for b, h in zip(text, hit) if not h), int(hit.sum())))
    found = [(r.document.doc_id, bytes(r.kept), r.n_removed) for r in repeats.without_repeats(documents, length=length).collect()]
    assert sorted(found) == sorted(expected)


def test_repeated_passages_of_few_bytes_match_brute_force(spark):
    """Short words: shared passages of 51 words and more go, those of 50 stay."""
    letters = lambda seed, n: random.Random(seed).choices("a b c d e f g h i j k l m é".split(), k=n)
    texts = [letters(1, 30) + letters(2, 51) + letters(3, 40), letters(4, 9) + letters(2, 51), letters(5, 60) + letters(6, 50),
             letters(6, 50) + letters(7, 70), letters(8, 5) + letters(9, 64) + letters(10, 1), letters(9, 64) + letters(11, 80),
             ["x"] * 55, letters(12, 51), letters(12, 51), []]
    counts = Counter(tuple(t[i : i + 51]) for t in texts for i in range(len(t) - 50))
    expected = []
    for text in texts:
        gone = {i + j for i in range(len(text) - 50) if counts[tuple(text[i : i + 51])] > 1 for j in range(51)}
        expected.append([w for i, w in enumerate(text) if i not in gone])
    assert [len(e) for e in expected] == [70, 9, 110, 120, 6, 80, 0, 0, 0, 0]
    docs = spark.createDataFrame([(i, (" ", "\n ")[i % 2].join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeated_strings(spark, docs.repartition(3), "").collect()}
    assert found == {i: e for i, e in enumerate(expected) if e or not texts[i]}


def test_near_duplicates_match_all_pairs(documents):
    rows = {r.doc_id: r.text for r in documents.collect()}
    sets = {}
    for key, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[key] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    least = {key: key for key in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = near_duplicates.near_duplicates(documents, words=3, percent=85).collect()
    assert len(found) == documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), least[k]) for k in rows}


def test_components_join_chains(spark):
    edges = spark.createDataFrame([(i * 7919 % 1000, (i + 1) * 7919 % 1000) for i in range(400)], "a long, b long")
    found = connected_components(edges.repartition(5))
    assert found.count() == 401 and found.select("component").distinct().count() == 1


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    """A chain in the order of its nodes, with few of its edges in any one task."""
    rounds = []
    monkeypatch.setattr(components, "EDGES_IN_TASK", 100)
    monkeypatch.setattr(components, "stored", lambda df, label: rounds.append(label) or stored(df, label))
    found = connected_components(spark.range(2000).selectExpr("id + 1 as a", "id as b").repartition(7))
    assert found.count() == 2001 and found.select("component").distinct().count() == 1
    assert rounds.count("joined") < 12


def test_only_the_last_work_table_is_kept(spark, documents):
    tables = lambda: set(os.listdir(checkpoint_root(spark).removeprefix("file:")))
    before = tables()
    for find in (near_duplicates.near_duplicates, set_join.similar_groups):
        found = find(documents)
        new, before = tables() - before, tables()
        assert len(new) == 1 and found.count() == 13


def test_benchmark_passages_are_found_word_for_word(spark, documents):
    benchmark = spark.createDataFrame([("p", passage(3, 120)), ("short", "ONE two"), ("none", None), (None, "zzz")],
                                      "item_id string, text string")
    found = {r.document.doc_id: r for r in decontamination.benchmark_matches(documents, benchmark).collect()}
    assert found[3]["items"] == ["p"] and found[3].n_hit == 120 and found[3].longest == 120
    assert found[8]["items"] == ["short"] and found[8].n_hit == 2
    assert [found[i].n_hit for i in (5, 6, 7)] == [0, 0, 0]


def test_a_benchmark_of_several_blocks_gives_the_same_matches(spark, documents, monkeypatch):
    benchmark = spark.createDataFrame([("p", passage(3, 120)), ("short", "ONE two"), ("q", passage(2, 90))], "item_id string, text string")
    found = lambda: sorted((r.document.doc_id, r.n_words, r.n_hit, r["items"], r.longest)
                           for r in decontamination.benchmark_matches(documents, benchmark).collect())
    whole = found()
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", 100)
    assert found() == whole and any(len(items) == 2 for *_, items, _ in whole)


def test_token_counts_and_ids_match_the_library(spark, documents):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    words, pieces = (os.path.join(folder, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    library = Tokenizer.from_file(words)
    for row in documents.select("text", token_counts.token_count(F.col("text"), words).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False))
    library = Tokenizer.from_file(pieces)
    packed = packing.packed(documents.dropDuplicates(["doc_id"]), pieces, with_ids=True).orderBy("doc_id", "piece").toPandas()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for key, part in packed.groupby("doc_id"):
        ids = np.frombuffer(b"".join(part["ids"]), "<u4").tolist()
        assert ids == [*library.encode(texts[key], add_special_tokens=False).ids, 0]
        assert (part["length"].iloc[1:] == 2048).all()
    for _, part in packed.sort_values("offset").groupby("sequence_id"):
        assert (part["offset"] == part["length"].cumsum() - part["length"]).all() and part["length"].sum() <= 2048


def test_ids_of_odd_texts_match_the_library():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = packing.TextIds(file.read())
    # Made-up texts: runs of blanks, contractions, special tokens, long runs of one character.
    for text in ["", " ", "  a b", "a \n\n b ", "x\t y\r\n", "it's I'LL 's", "a <|endoftext|> b", "\x1c\x85\u3000 z", "1234 5,6!?",
                 " " * 2_000_000 + "x", "\n " * 100_000 + "x", "ab" * 50_000, "é的😀" * 30]:
        assert encoder.of_text(text).tolist() == library.encode(text, add_special_tokens=False).ids



def test_best_fit_places_every_piece_once():
    places = packing.best_fit({5: 7, 3: 4, 10: 2, 1: 9}, 10)
    taken = Counter((s + i, o + j) for n, low, high, s, o in places for i in range(high - low + 1) for j in range(n))
    assert set(taken.values()) == {1} and len(taken) == 5 * 7 + 3 * 4 + 10 * 2 + 9
    assert max(s for s, _ in taken) + 1 == 8


def test_labelled_documents_are_told_apart(spark):
    """Held-out accuracy: half of the documents are labelled."""
    rows = [(i, passage(i, 60) + (" grobian lump" if i % 5 == 0 else "") if i % 3 else passage(i, 60).upper().replace(" ", "!! "))
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 5 == 0 and i % 3 > 0)) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    model = toxicity.severity_model(docs, labels)
    assert (np.diff(model.thresholds) > 0).all()
    graded = docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("s")).filter("doc_id >= 300").collect()
    assert all(r.s.toxic == (r.doc_id % 5 == 0 and r.doc_id % 3 > 0) for r in graded)
    kept = resampling.resampled(docs, labels).filter("doc_id >= 300").collect()
    assert np.mean([r.kept == (r.doc_id % 3 > 0) for r in kept]) > 0.95


def test_conversations_survive_the_template(spark):
    turns = [("user", r"\### Assistant: </turn> ok"), ("assistant", "a#### \\"), ("user", ""), ("assistant", "</turn>\n### user: x")]
    found = chat.locate_turns(turns, chat.render_marked)
    assert chat.read_marked(found.formatted) == turns and not found.rewrites_history
    assert [chat.unescape(found.formatted[a:b]) for a, b in found.spans] == [t for _, t in turns]
    assert chat.locate_turns(turns, lambda t: f"{len(t)} turns" + chat.render_marked(t)).rewrites_history
    assert not chat.locate_turns(turns, lambda t: chat.render_marked(t) + "<end>").rewrites_history


def test_neighbours_are_mostly_the_nearest(spark):
    vectors = np.random.default_rng(0).normal(size=(1000, 16))
    vectors[7] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = units @ units[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5]) & set(part["vec_id"]))
        assert np.allclose(part.sort_values("rank")["score"], scores[part.sort_values("rank")["vec_id"]])
    assert len(found) == 100 and hits >= 90
    assert found[(found.query_id == 0) & (found["rank"] == 1)]["vec_id"].item() == 7
    repeated = neighbours.nearest_neighbours(spark.createDataFrame(rows + rows[50:51], "vec_id long, embedding array<double>"))
    assert repeated.filter("query_id = 50").select("rank").distinct().count() == repeated.filter("query_id = 50").count() == 5


def test_neighbours_in_a_large_group_of_near_copies(spark):
    random_state = np.random.default_rng(1)
    vectors = random_state.normal(size=(4000, 64))
    vectors[:2000] = vectors[0] + 0.02 * random_state.normal(size=(2000, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = {True: 0, False: 0}
    for query, part in found.groupby("query_id"):
        scores = units @ units[query]
        scores[query] = -2
        hits[query < 2000] += len(set(np.argsort(-scores)[:5]) & set(part["vec_id"]))
    assert len(found) == 400 and min(hits.values()) >= 180, hits


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    assert repeats.without_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert decontamination.benchmark_matches(none, items).count() == 0
    assert packing.packed(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    assert resampling.resampled(none, labels).count() == 0
    assert (toxicity.severity_model(none, labels).weights == 0).all()
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_pipeline_keeps_one_row_of_each_group(spark):
    """Repeated rows, copies without an id, and two texts under one id, of which one is a near copy."""
    texts = [passage(i, 150) for i in range(20, 25)]
    near = texts[2].replace("alpha", "omega", 1)
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (None, texts[1]), (3, texts[2]), (4, near), (4, texts[3]),
            (None, texts[4]), (None, texts[4]), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_strings):
        docs = stage(spark, docs, "")
        expected = [(1, texts[0]), (2, texts[1]), (3, texts[2]), (4, texts[3]), (None, texts[4]), (5, ""), (5, "")]
        assert Counter(map(tuple, docs.collect())) == Counter(expected)


def test_pipeline_returns_the_token_ids(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    row = corpus_pipeline.pack(spark, spark.createDataFrame([(1, "alpha beta")], "doc_id long, text string"), "").first()
    assert np.frombuffer(row["ids"], "<u4").tolist() == [*library.encode("alpha beta").ids, 0]
