"""Severity of toxic language by cumulative-link ordinal regression.

A text's score is the sum of the weights of its distinct words, hashed into
``BUCKETS``. Ordered thresholds cut the scores into grades: the chance of a grade
above k is the logistic function of score less threshold k, with the same weights at
every threshold. The sum of these chances is the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.llm.batches import TextBlock, Words, text_blocks
from cumulo.llm.labelled import labelled_sample

BUCKETS = 1 << 18
LABELLED_DOCUMENTS = 20_000
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text as buckets, and the text of each."""
    words = Words(block, _LETTERS)
    row = np.repeat(np.arange(len(words.counts)), words.counts)
    found = np.unique(row * BUCKETS + (words.hashes & np.uint64(BUCKETS - 1)).astype(np.int64))
    return found % BUCKETS, found // BUCKETS


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        buckets, row = _features(block)
        edges = np.searchsorted(row, np.arange(len(block.starts) + 1))
        lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(buckets.astype(np.int32)))
        yield pa.record_batch({"label": block.rows.column("label"), "words": lists})


@dataclass
class SeverityModel:
    """Word weights by bucket, and rising thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """The chance of a grade above each threshold, by text."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def _marked_words(words: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much more often each bucket occurs in toxic texts, in standard errors, if at least five."""
    flat, row = np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])
    inside, total = np.bincount(flat, toxic[row], BUCKETS), np.bincount(flat, minlength=BUCKETS)
    share = toxic.mean()
    return (inside - share * total) / np.sqrt(np.maximum(total, 1) * share * (1 - share) + 1e-9)


def grades_from_flags(words: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 where labels only say whether a text is toxic.

    Toxic texts are ranked by how many different words they have that mark toxic
    texts, and cut into three parts of about equal size.
    """
    marked = _marked_words(words, toxic) > 5
    count = np.array([marked[w].sum() for w in words])
    cuts = np.quantile(count[(toxic > 0) & (count > 0)], [1 / 3, 2 / 3]) if (count[toxic > 0] > 0).any() else [0, 0]
    return np.where(toxic > 0, 1 + np.searchsorted(cuts, count, "left"), 0)


def fit_severity(words: list[np.ndarray], grades: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> SeverityModel:
    """Fit weights and thresholds by gradient steps on the likelihood of the grades.

    Only words that occur clearly more often in texts of a grade above 0 get a weight.
    """
    top = max(1, int(grades.max(initial=0)))
    model = SeverityModel(np.zeros(BUCKETS), np.arange(top) + 1.0)
    if not len(words) or not (grades > 0).any() or (grades > 0).all():
        return model
    useful = np.flatnonzero(_marked_words(words, (grades > 0).astype(float)) > 5)
    flat, row = np.concatenate(words), np.repeat(np.arange(len(words)), [len(w) for w in words])
    used = np.isin(flat, useful)
    column, row = np.searchsorted(useful, flat[used]), row[used]
    weights, beyond = np.zeros(len(useful)), grades[:, None] > np.arange(top)
    first, gaps = 1.0, np.zeros(top - 1)  # thresholds rise by exp(gap)
    parameters = np.concatenate([weights, [first], gaps])
    momentum = spread = np.zeros(len(parameters))
    for step in range(1, steps + 1):
        weights, first, gaps = np.split(parameters, [len(useful), len(useful) + 1])
        fitted = SeverityModel(weights, first + np.concatenate([[0], np.cumsum(np.exp(gaps))]))
        error = fitted.above(np.bincount(row, weights[column], len(words))) - beyond
        by_threshold = -error.mean(axis=0)
        slope = np.concatenate([
            np.bincount(column, error.sum(axis=1)[row], len(useful)) / len(words) + penalty * weights,
            [by_threshold.sum()], np.exp(gaps) * np.cumsum(by_threshold[::-1])[::-1][1:]])
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        parameters = parameters - 0.1 * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model.weights[useful] = fitted.weights
    model.thresholds = fitted.thresholds
    return model


def severity_model(documents: DataFrame, labels: DataFrame, label: str = "toxic") -> SeverityModel:
    """Fit on at most ``LABELLED_DOCUMENTS`` labelled documents.

    Labels above 1 are taken as grades; if there are only 0 and 1, grades are derived.
    """
    sample = (labelled_sample(documents, labels, label, LABELLED_DOCUMENTS)
              .mapInArrow(_feature_rows, "label int, words array<int>").toArrow())
    words = [w.values.to_numpy() for w in sample.column("words")]
    grades = sample.column("label").to_numpy()
    if len(words) and grades.max() <= 1:
        grades = grades_from_flags(words, grades.astype(float))
    return fit_severity(words, grades)


def severity(text: Column, model: SeverityModel) -> Column:
    """A text's expected severity, likeliest grade by thresholds and whether it is toxic.

    Null and wordless texts have a score of 0, which a fitted model grades as clean.
    """
    used = np.flatnonzero(model.weights)
    values, thresholds = model.weights[used], model.thresholds

    @F.arrow_udf(T.StructType([T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType()),
                               T.StructField("toxic", T.BooleanType())]))
    def grade(texts: pa.Array) -> pa.Array:
        weights = np.zeros(BUCKETS)
        weights[used] = values
        scores = [np.zeros(0)]
        for block in text_blocks([pa.record_batch({"text": texts})], "text"):
            buckets, row = _features(block)
            scores.append(np.bincount(row, weights[buckets], minlength=len(block.starts)))
        above = SeverityModel(weights, thresholds).above(np.concatenate(scores))
        grades = (above >= 0.5).sum(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(grades), pa.array(grades > 0)],
                                          ["severity", "grade", "toxic"])

    return grade(text)
