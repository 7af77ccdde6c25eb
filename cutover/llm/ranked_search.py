"""Ranked search of texts for the words of given items, with each kind of text scored once.

Of a document, only its terms among those of the items count, and its length. Documents
alike in both score alike for every item: they are one class. Classes are scored as
sparse products with the items' terms, and the best ones are expanded into their
documents. Terms are weighted by how few documents hold them, and a term's further
occurrences count less and less, the more so in long documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutover.llm.words import term_splitter
from cutover.session import new_run_folder
from cutover.sources.sinks import staged

#: Bytes of item texts that are searched for together: their terms are sent to every task.
BLOCK = 16_000_000
#: Scores and postings that a task holds at a time.
CELLS = 4_000_000
#: A document of average length has this m; LENGTH of it is in proportion to the length.
AVERAGE, LENGTH = 100, 25


class _Items:
    """The terms of a block of items as postings: the items that hold each term, and how often."""

    def __init__(self, texts: list[str]):
        terms_of = term_splitter(digits=True)
        found = [Counter(terms_of((text or "").encode())) for text in texts]
        self.size = len(texts)
        self.terms = {term: k for k, term in enumerate(sorted(set().union(*found)))}
        pairs = sorted((self.terms[term], item, n) for item, terms in enumerate(found) for term, n in terms.items())
        term, self.item, self.times = (np.array([p[k] for p in pairs], np.int64) for k in range(3))
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))


def _vectors(documents: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and those among ``terms`` with their occurrences."""
    known = documents.sparkSession.sparkContext.broadcast(terms)
    terms_of = term_splitter(digits=True)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            sizes, at, times, ends = [], [], [], [0]
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(filter(None, map(number.get, words)))
                sizes.append(len(words))
                for term in sorted(found):
                    at.append(term)
                    times.append(found[term])
                ends.append(len(at))
            offsets = pa.array(ends, pa.int32())
            columns = [batch["key"], pa.array(sizes, pa.int64())]
            columns += [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (at, times)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "size", "terms", "times"])

    return documents.mapInArrow(read, "key long, size long, terms array<int>, times array<int>")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and the length of each."""
    return column.flatten().to_numpy().astype(np.int64), column.value_lengths().to_numpy().astype(np.int64)


def _best(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Which rows are among the ``k`` of their item with the highest scores, ties by ``first``."""
    order = np.lexsort((first, -score, item))
    ranked = item[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _scores(items: _Items, weights: np.ndarray, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of the batch's classes for all items, a few classes at a time: the first one's row, and a table."""
    term, counts = _flat(batch["terms"])
    times = _flat(batch["times"])[0]
    row = np.repeat(np.arange(batch.num_rows), counts)
    m = batch["m"].to_numpy()[row]
    value = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * m))
    postings = (items.starts[1:] - items.starts[:-1])[term]
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, postings, batch.num_rows).astype(np.int64))])
    low = 0
    while low < batch.num_rows:
        most = max(1, CELLS // items.size)
        high = min(low + most, max(low + 1, int(np.searchsorted(ends, ends[low] + CELLS, "right")) - 1), batch.num_rows)
        some = slice(*np.searchsorted(row, [low, high]))
        n = postings[some]
        at = np.repeat(items.starts[term[some]], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        table = np.zeros((high - low) * items.size, np.int64)
        np.add.at(table, np.repeat(row[some] - low, n) * items.size + items.item[at], np.repeat(value[some], n) * items.times[at])
        yield low, table.reshape(high - low, items.size)
        low = high


def _best_classes(classes: DataFrame, items: _Items, weights: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best classes of each item, by score and then by their first document."""
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        held = np.zeros((4, 0), np.int64)  # item, score, first document, class
        least = np.ones(items.size, np.int64)
        for batch in batches:
            first, of = batch["first"].to_numpy(), batch["class"].to_numpy()
            for low, table in _scores(items, weights, batch):
                row, item = np.nonzero(table >= least)
                held = np.concatenate([held, np.stack([item, table[row, item], first[low + row], of[low + row]])], axis=1)
                held = held[:, _best(held[0], held[1], held[2], k)]
                full = np.bincount(held[0], minlength=items.size) >= k
                lowest = np.full(items.size, np.iinfo(np.int64).max)
                np.minimum.at(lowest, held[0], held[1])
                least = np.where(full, lowest, 1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["item", "score", "first", "class"])

    found = classes.mapInArrow(score, "item long, score long, first long, class long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _search(documents: DataFrame, ids: list, texts: list[str], k: int) -> DataFrame:
    """The ``k`` best documents of each item of a block: item, rank, key and score."""
    spark = documents.sparkSession
    items = _Items(texts)
    # Number 0 stands for no term, so that terms unknown to the items drop out by themselves.
    vectors = staged(new_run_folder(spark, "vectors"))(_vectors(documents, {term: at + 1 for term, at in items.terms.items()}))
    n, total = vectors.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(items.terms), np.int64)
    for row in holding:
        weights[row["term"] - 1] = math.floor(1000 * math.log((2 * n + 2) / (2 * row["count"] + 1)))
    m = F.expr(f"{AVERAGE - LENGTH} + ({LENGTH} * size * {n}L) div {max(1, total)}L").alias("m")
    zero_based = F.transform("terms", lambda t: t - 1).alias("terms")
    kinds = vectors.where(F.size("terms") > 0).select("key", m, zero_based, "times")
    kinds = kinds.withColumn("class", F.xxhash64("m", "terms", "times"))
    # The hash spreads the classes; grouping by the contents too keeps texts apart whose hashes are equal by chance.
    contents = ["class", "m", "terms", "times"]
    classes = kinds.groupBy(*contents).agg(F.min("key").alias("first"))
    best = staged(new_run_folder(spark, "best"))(_best_classes(classes, items, weights, k))
    wanted = best.select("first", "class").distinct()
    chosen = kinds.withColumnRenamed("key", "first").join(wanted, ["first", "class"]).distinct()
    # Of a large class, each task passes on only its first documents.
    order = Window.partitionBy(*contents).orderBy("key")
    held = kinds.join(wanted.select("class").distinct(), "class", "left_semi")
    members = held.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).join(chosen, contents)
    final = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    ranked = best.join(members.select("first", "class", "key"), ["first", "class"]).withColumn("rank", F.row_number().over(final))
    names = spark.createDataFrame(list(enumerate(ids)), "item long, id long")
    return ranked.where(F.col("rank") <= k).join(names, "item").select("id", "rank", "key", "score")


def search(documents: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str, k: int) -> DataFrame:
    """The ``k`` documents that match each item best: the columns ``item``, rank (from 1), ``key`` and score.

    Only documents that share a term with the item are listed; equal scores go by
    ascending key. Keys are integers; documents and items with a NULL key take no
    part, NULL texts have no terms, and items equal in key and text count once.
    Items are searched for in blocks of a bounded size, each against all documents.
    """
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    asked = items.where(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("id"), F.coalesce(item_text, F.lit("")).alias("text")).distinct()
    blocks = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BLOCK))
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        if rows:
            found.append(_search(texts, [r["id"] for r in rows], [r["text"] for r in rows], k))
    if not found:
        return documents.sparkSession.createDataFrame([], f"`{item}` long, rank int, `{key}` long, score long")
    union = found[0]
    for part in found[1:]:
        union = union.unionByName(part)
    return union.select(F.col("id").alias(item), "rank", F.col("key").alias(key), "score")
