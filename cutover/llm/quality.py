"""A quality classifier for texts: hashed word n-grams in a logistic regression.

Weights are learned with follow-the-regularised-leader updates, which keep a
learning rate per feature and set the weights of uninformative features to zero.
A score is a sparse dot product of a text's n-gram shares with the weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Weights are kept for 2**BITS hashed features.
BITS = 18
#: At most about this many labelled texts are learned from; a random share of the labels beyond it.
SAMPLE = 12_000
#: The sample is dealt to this many learners, whose weights are averaged.
LEARNERS = 6
EPOCHS = 2
#: Learning rate, its smoothing, and the strengths of the absolute and the squared penalty.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 1e-4, 1e-3
#: A text's feature values add up to this, so that weights of moderate size can decide.
SCALE = 60.0
#: Characters of text whose features are held in memory together.
STRETCH = 2_000_000

#: Words, and runs of signs, which count as words too.
_words = re.compile(r"\w+|[^\w\s]+").findall


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts, one after another, and where each text's begin (and the last one's end).

    They are the hashed words and pairs of adjacent words. A word that repeats the
    one before it gives the same two features whatever the word is, so that
    repetition can be learned from words never seen. The first feature of every
    text is the intercept.
    """
    words = [_words(text) for text in texts]
    distinct = list(set().union(*words))
    place = dict(zip(distinct, range(len(distinct)), strict=True))
    hashes = np.fromiter((zlib.crc32(w.lower().encode()) for w in distinct), np.uint64, len(distinct))
    counts = np.fromiter(map(len, words), np.int64, len(words))
    at = np.fromiter(map(place.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
    word = hashes[at]
    before = np.concatenate([word[:1], word[:-1]])
    first = (np.cumsum(counts) - counts)[counts > 0]
    repeats = word == before
    repeats[first] = False
    before[first] = 0
    single = np.where(repeats, np.uint64(1), word) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
    pairs = np.where(repeats, np.uint64(1), word * np.uint64(0x9E3779B1) + before) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)
    starts = np.concatenate([[0], np.cumsum(2 * counts + 1)])
    out = np.zeros(starts[-1], np.int64)
    text_of = np.repeat(np.arange(len(texts)), counts)
    slot = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
    base = starts[:-1][text_of]
    out[base + 1 + slot] = single
    out[base + 1 + slot + counts[text_of]] = pairs
    return out, starts


def _stretches(texts: pa.Array) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= STRETCH:
            yield held
            held, size = [], 0
    if held:
        yield held


def learn(texts: list[str], labels: list[int]) -> np.ndarray:
    """The weights that one learner finds for texts labelled 0 or 1."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    weigh = lambda z, n: np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    examples = []
    for text, label in zip(texts, labels, strict=True):
        where, counts = np.unique(_features([text])[0], return_counts=True)
        examples.append((where, SCALE * counts / counts.sum(), label))
    for _ in range(EPOCHS):
        for where, share, label in examples:
            w = weigh(z[where], n[where])
            gradient = (1 / (1 + np.exp(-np.clip(w @ share, -35, 35))) - label) * share
            grown = n[where] + gradient**2
            z[where] += gradient - (np.sqrt(grown) - np.sqrt(n[where])) / ALPHA * w
            n[where] = grown
    return weigh(z, n)


def fit(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, sample: int = SAMPLE) -> np.ndarray:
    """Learn weights from the documents that ``labels`` (key, label 0 or 1) marks.

    About ``sample`` labelled keys at most are drawn by a hash of the key, so that
    the learners and what is sent to them stay small whatever the corpus holds.
    Labels that are NULL or neither 0 nor 1 are left out, NULL texts count as
    empty, and without any label all weights are 0 (a score of 0.5).
    """
    spark = documents.sparkSession
    marked = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")
    )
    share = min(1.0, sample / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(drawn), "_key")
    dealt = rows.select(F.pmod(F.xxhash64("_key", F.lit(2)), F.lit(LEARNERS)).alias("_learner"), "_key", "_text", "_label")

    def one(group: pa.Table) -> pa.Table:
        group = group.sort_by([("_key", "ascending"), ("_label", "ascending")])
        order = np.random.default_rng(0).permutation(group.num_rows)
        group = group.take(pa.array(order))
        found = learn([t or "" for t in group["_text"].to_pylist()], group["_label"].to_pylist())
        return pa.table({"rows": [group.num_rows], "weights": [found.astype(np.float32).tobytes()]})

    found = dealt.groupBy("_learner").applyInArrow(one, "rows long, weights binary").collect()
    if not found:
        return np.zeros(1 << BITS, np.float32)
    each = np.stack([np.frombuffer(row["weights"], np.float32) for row in found])
    return np.average(each, axis=0, weights=[row["rows"] for row in found]).astype(np.float32)


def score(weights: np.ndarray, texts: list[str]) -> np.ndarray:
    """How likely each text is of label 1; a text without words gets what the intercept says."""
    features, starts = _features(texts)
    sums = np.add.reduceat(weights[features].astype(np.float64), starts[:-1])
    return 1 / (1 + np.exp(-np.clip(SCALE * sums / np.diff(starts), -35, 35)))


def scorer(spark: SparkSession, weights: np.ndarray) -> Callable[[Column], Column]:
    """A function from a text column to its score between 0 and 1; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        each = [score(shared.value, some) for some in _stretches(texts)]
        return pa.array(np.concatenate(each) if each else [], pa.float64())

    return scores
