"""Exact join of near-equal texts by the Jaccard similarity of their word n-grams.

Two sets that are similar enough differ in few elements. Each set is hashed into a
parity sketch: its elements are dealt to B words by hash, and XORed into them. An
element that only one of two sets has changes one word, so the number of words in
which two sketches differ is a lower bound of what the sets differ by, and with at
most t differences B - t words are equal. For each band of set sizes t is known;
documents meet where a sketch word is equal, and their texts decide.

Those that meet are not compared in pairs, but each with the centre of its group.
How they differ from the centre tells which of them differ little from each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutover.session import new_run_folder, work_root

#: Bytes of text that are hashed together; a longer text is hashed alone.
STRETCH = 1_000_000
#: Of the words of a sketch, this part more than needed is made, and the emptiest of them are left out.
SPARE = 0.25
#: Words of 64 bits that tell which documents are compared.
WORDS = 2**18
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, one text after another, and the text that each belongs to.

    Letters A-Z are lower-cased; words are separated by ASCII white space. A text
    of fewer than ``width`` words has its whole sequence as one shingle.
    """
    data = np.frombuffer(b"\n" + b"\n".join(t.lower() for t in texts) + b"\n", np.uint8)
    space = _SPACE[data]
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data) - 1), out=sums[1:])
    word = _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
    text_of = np.searchsorted(bounds, starts, "right") - 1
    counts = np.bincount(text_of, minlength=len(texts))
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(word))  # words from here to the text's end
    hashes = np.full(len(word), width, np.uint64)
    for k in range(width):
        there = left > k
        hashes[there] = _mix(hashes[there] * np.uint64(3) + np.concatenate([word[k:], np.zeros(k, np.uint64)])[: len(word)][there])
    first = np.repeat(np.cumsum(counts) - counts, counts) == np.arange(len(word))
    taken = (left >= width) | first
    hashes, text_of = hashes[taken], text_of[taken]
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return hashes[new], text_of[new]


def sketch_keys(hashes: np.ndarray, text_of: np.ndarray, sizes: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The sketch words by which each text can be met, as keys, and their texts.

    A text of band b, of sizes from (1/least)**b on, meets partners of its own and
    the next band in the sketches of band b, and those of the band below in that
    band's. If it and a partner can differ in d words at most, one of the first d + 1
    words of both is equal, in any common order; theirs begins with the words of most
    elements. Each text takes the d that its own size allows.
    """
    keys, owners = [], []
    band = np.floor(np.log(np.maximum(sizes, 1)) / -np.log(least) + 1e-9).astype(np.int64)
    for lower in (0, 1):
        level = band - lower
        smaller = least ** -(level + 1.0)
        differ = np.floor((1 - least) / (1 + least) * smaller * (1 + 1 / least) + 1e-6).astype(np.int64)
        largest = smaller if lower else sizes / least  # partner
        own = np.floor((1 - least) / (1 + least) * (sizes + largest) + 1e-6).astype(np.int64)
        words = np.where((sizes > 0) & (level >= 0), differ + 1 + np.ceil(SPARE * differ).astype(np.int64), 0)
        base = np.cumsum(words) - words
        there = words[text_of] > 0
        owner, element = text_of[there], hashes[there]
        slot = base[owner] + (element % words[owner].astype(np.uint64)).astype(np.int64)
        total = int(words.sum())
        content, filled = np.zeros(total, np.uint64), np.bincount(slot, minlength=total)
        np.bitwise_xor.at(content, slot, _mix(element + np.uint64(1)))
        of = np.repeat(np.arange(len(sizes)), words)
        place = np.arange(total) - base[of]
        key = _mix(content + _mix(place.astype(np.uint64) * np.uint64(4096) + level[of].astype(np.uint64)))
        order = np.lexsort((key, -filled, of))
        chosen = order[np.arange(total) - base[of] <= own[of]]
        keys.append(key[chosen])
        owners.append(of[chosen])
    return np.concatenate(keys), np.concatenate(owners)


def _signed(documents: DataFrame, key: str, text: str, width: int, least: float) -> DataFrame:
    """Per document: the size of its set, a hash of the set, and the keys to meet others by."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = 0
            while low < batch.num_rows:
                texts, size, high = [], 0, low
                while high < batch.num_rows and (size < STRETCH or high == low):
                    texts.append((batch["text"][high].as_py() or "").encode())
                    size, high = size + len(texts[-1]), high + 1
                hashes, text_of = shingles(texts, width)
                sizes = np.bincount(text_of, minlength=len(texts))
                content = np.zeros(len(texts), np.uint64)
                np.bitwise_xor.at(content, text_of, _mix(hashes + np.uint64(2)))
                content = _mix(content + sizes.astype(np.uint64))
                keys, owner = sketch_keys(hashes, text_of, sizes, least)
                order = np.argsort(owner, kind="stable")
                offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].slice(low, high - low),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[order].view(np.int64))),
                    ],
                    ["key", "n", "set", "keys"],
                )
                low = high

    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(sign, f"key {kind}, n long, set long, keys array<long>")


def _settled(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read again: loops then plan each turn afresh."""
    path = new_run_folder(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _components(links: DataFrame) -> DataFrame:
    """The smallest node that each node (long) of the links (one, other) can reach, as (node, label)."""
    edges = _settled(links.select("one", "other").union(links.select(F.col("other"), F.col("one"))).distinct())
    labels = _settled(edges.groupBy(F.col("one").alias("node")).agg(F.least(F.min("other"), F.first("one")).alias("label")))
    while True:
        near = edges.join(labels.withColumnRenamed("node", "other"), "other").groupBy(F.col("one").alias("node")).agg(F.min("label").alias("near"))
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        # Then each takes over the label of its label, which halves the way along chains.
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("far"))
        new = _settled(lower.join(jump, "next").select("node", "label", F.least("next", "far").alias("new")))
        labels = new.select("node", F.col("new").alias("label"))
        if not new.where("new != label").limit(1).count():
            return labels


def _differences(width: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Per pair of texts, the shingles that only one of them has; equal texts in a row on the left are hashed once."""

    def differing(centres: pa.Array, others: pa.Array) -> pa.Array:
        text, known, found = None, None, []
        for one, other in zip(centres, others, strict=True):
            if known is None or one.as_py() != text:
                text = one.as_py()
                known = shingles([text.encode()], width)[0]
            found.append(np.setxor1d(known, shingles([other.as_py().encode()], width)[0], assume_unique=True).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return differing


def _stars(signed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (centre, set) such that any two sets with a common key are both compared with one centre.

    The centre of a key is the set that meets most others. Of many edited copies of
    one text that is the least edited one, so nearly all keys of a group agree on it
    and the pairs grow with the sets.
    """
    # Written first, so that its size is known and a short list doesn't make Spark shuffle all keys.
    later = _settled(signed.select("key", "set").join(sets.select("set", "first"), "set").where("key != first").select("key"))
    keys = signed.where("n > 0").join(later, "key", "left_anti").select(F.explode("keys").alias("key"), "set")
    met = _settled(keys.withColumn("met", F.count("*").over(Window.partitionBy("key"))).where("met > 1"))
    ranks = met.groupBy("set").agg(F.sum("met").alias("rank"))
    centres = met.join(ranks, "set").groupBy("key").agg(F.max(F.struct("rank", "set"))["set"].alias("centre"))
    return met.join(centres, "key").where("set != centre").select("centre", "set").distinct()


def _marked(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The texts of the pairs' documents ``doc_a`` and ``doc_b``, marked ``is_centre`` and ``is_other``, and few more.

    A bit per hash of a document says that it is wanted. All bits together have a fixed
    size, so they are broadcast, and no text is shuffled that isn't compared.
    """
    word = F.expr(f"pmod(shiftright(xxhash64(first), 6), {WORDS}L)")
    bit = F.expr("shiftleft(1L, int(pmod(xxhash64(first), 64)))")
    ends = pairs.select(F.col("doc_a").alias("first"), F.lit(True).alias("centre")).union(pairs.select("doc_b", F.lit(False)))
    wanted = ends.groupBy(word.alias("word")).agg(
        F.bit_or(F.when(F.col("centre"), bit).otherwise(0)).alias("centres"), F.bit_or(F.when(F.col("centre"), 0).otherwise(bit)).alias("others")
    )
    found = texts.join(F.broadcast(wanted), word == F.col("word"))
    is_centre, is_other = (F.col(side).bitwiseAND(bit) != 0 for side in ("centres", "others"))
    return found.select("first", "text", is_centre.alias("is_centre"), is_other.alias("is_other")).where("is_centre OR is_other")


def _compared(stars: DataFrame, sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs with the sizes ``a`` of the centre and ``b`` of the set, and the shingles in which they differ."""
    sized = _settled(
        stars.join(sets.select(F.col("set").alias("centre"), F.col("n").alias("a"), F.col("first").alias("doc_a")), "centre").join(
            sets.select("set", F.col("n").alias("b"), F.col("first").alias("doc_b")), "set"
        )
    )
    held = _settled(_marked(texts, sized))
    both = sized.join(held.where("is_other").select(F.col("first").alias("doc_b"), F.col("text").alias("text_b")), "doc_b").join(
        held.where("is_centre").select(F.col("first").alias("doc_a"), F.col("text").alias("text_a")), "doc_a"
    )
    return both.select("centre", "set", "a", "b", F.arrow_udf(_differences(width), "array<long>")("text_a", "text_b").alias("differ"))


def _links(compared: DataFrame, percent: int) -> DataFrame:
    """The links (one, other) that hold each group of sets around a centre together.

    Sets s and v that lack r(s) and r(v) shingles of their centre c, and have k of
    their differences from it in common, share |c| - r(s) - r(v) + k shingles. With
    cost(s) = (100 + percent) * r(s) + percent * |s| they are linked if

        (100 + percent) * k >= cost(s) + cost(v) - (100 + percent) * |c|

    Two sets linked to the centre need no comparison. If s isn't linked to it, the
    right side is positive, so s and v must have differences in common. They meet by
    the rarest of these, if enough of both are left from there on in order of rarity.
    """
    whole = 100 + percent
    lacking = (F.size("differ") - F.col("b") + F.col("a")) / 2
    rows = _settled(compared.withColumn("cost", (whole * lacking + percent * F.col("b")).cast("long")))
    near = F.col("cost") <= 100 * F.col("a")
    # Lists are written before rows are chosen by them: their size is then known, and short ones move no rows.
    apart = _settled(rows.where(~near).select("centre").distinct())
    single = rows.join(apart, "centre", "left_semi").select("centre", "set", "a", "cost", F.explode("differ").alias("shingle"))
    shared = single.withColumn("holders", F.count("*").over(Window.partitionBy("centre", "shingle"))).where("holders > 1")
    commonest = Window.partitionBy("centre", "set").orderBy(F.desc("holders"), F.desc("shingle"))
    seeks = ~near & (whole * F.col("left") >= F.col("cost") - 100 * F.col("a"))
    is_sought = whole * F.col("left") > F.col("cost") - percent * F.col("a")
    placed = shared.withColumn("left", F.row_number().over(commonest)).drop("holders")
    placed = _settled(placed.where(seeks | is_sought))
    seeking, sought = placed.where(seeks), placed.where(is_sought)
    met = seeking.select("centre", "shingle", "a", F.col("set").alias("one"), F.col("cost").alias("cost_one"), F.col("left").alias("left_one")).join(
        sought.select("centre", "shingle", F.col("set").alias("other"), "cost", "left"), ["centre", "shingle"]
    )
    enough = whole * F.least("left_one", "left") >= F.col("cost_one") + F.col("cost") - whole * F.col("a")
    pairs = met.where((F.col("one") != F.col("other")) & enough).select("centre", F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
    pairs = _settled(pairs.distinct())
    paired = pairs.select("centre", F.col("one").alias("set")).union(pairs.select("centre", "other")).distinct()
    needed = _settled(rows.join(paired, ["centre", "set"], "left_semi"))
    ones = needed.select("centre", F.col("set").alias("one"), "a", F.col("cost").alias("cost_one"), F.col("differ").alias("differ_one"))
    others = needed.select("centre", F.col("set").alias("other"), "cost", "differ")
    common = F.size(F.array_intersect("differ_one", "differ"))
    further = pairs.join(ones, ["centre", "one"]).join(others, ["centre", "other"])
    further = further.where(whole * common >= F.col("cost_one") + F.col("cost") - whole * F.col("a"))
    return rows.where(near).select(F.col("centre").alias("one"), F.col("set").alias("other")).union(further.select("one", "other"))


def linked_documents(documents: DataFrame, key: str, text: str, width: int, least: float) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest key that links reach from it.

    Two documents are linked if at least the part ``least`` of their shingles of
    ``width`` words is common to both. NULL and empty texts have no shingles and
    no links, and equal texts are one class from the start. Keys must be unique integers.
    """
    work_root(documents.sparkSession)
    signed = _settled(_signed(documents, key, text, width, least))
    sets = _settled(signed.where("n > 0").groupBy("set").agg(F.min("key").alias("first"), F.first("n").alias("n")))
    texts = documents.select(F.col(key).alias("first"), F.col(text).alias("text"))
    labels = _components(_links(_compared(_stars(signed, sets), sets, texts, width), round(100 * least)))
    classes = sets.join(labels, sets["set"] == labels["node"], "left").select("set", "first", F.coalesce("label", "set").alias("label"))
    lowest = classes.groupBy("label").agg(F.min("first").alias("component_id"))
    component = classes.join(lowest, "label").select("set", "component_id")
    return signed.join(component, "set", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")
    )
