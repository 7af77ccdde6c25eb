"""Source divergence, ranked search and sharding against plain versions, on small rows made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cutover.llm import divergence, queries, ranked_search, sharding
from cutover.llm.words import term_splitter


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    queries.share_package(spark)


def lowered(text):
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS_AND_DIGITS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_texts(seed, n):
    """Texts over a few words, with copies, odd signs, an empty one, a NULL and a very long one."""
    pick = random.Random(seed)
    words = ["Alpha", "beta", "gamma7", "ÉTÉ", "日本", "x", "don't", "Öl\x7f", "a b", *(f"w{k}" for k in range(30))]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 40))) for _ in range(n)]
    return [*texts, *texts[: n // 3], *[texts[0]] * 30, "", None, "--- \n\t!", " ".join(pick.choices(words, k=50_000))]


def test_terms_are_the_matches_of_the_patterns():
    text = "Aé9 b_c\x7fÀ Z 0x日本\n'q" + "".join(map(chr, range(300)))
    for digits, pattern in ((False, LETTERS), (True, LETTERS_AND_DIGITS)):
        assert [t.decode() for t in term_splitter(digits)(text.encode())] == pattern.findall(lowered(text))


def plain_divergence(rows, least, top):
    counts, docs = {}, {}
    for text, domain, source in rows:
        found = Counter(LETTERS.findall(lowered(text)))
        counts.setdefault((domain or "", source or ""), Counter()).update(found)
        docs.setdefault(domain or "", Counter()).update(found.keys())

    def shares(found, terms):
        total = sum(found[t] for t in terms)
        return {t: 1 + 10**9 * (found[t] + 2) // (total + 2 * len(terms)) for t in terms}

    out = set()
    for domain, held in docs.items():
        terms = [t for t, n in held.items() if n >= least]
        own = {source: found for (d, source), found in counts.items() if d == domain}
        usual = shares(sum(own.values(), Counter()), terms)
        share = {source: shares(found, terms) for source, found in own.items()}
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in share.items():
            pairs = sorted((-sum(gap(p[t], q[t]) for t in terms), other.encode()) for other, q in share.items() if other != source)
            single = sorted((-gap(p[t], usual[t]), t.encode()) for t in terms if own[source][t] and p[t] > usual[t])[:top]
            for part, found in (("pair", pairs), ("term", single)):
                out |= {(domain, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("groups, terms, held", [(64, 4096, 1_000_000), (2, 5, 20)])
def test_divergence_of_sources(spark, monkeypatch, groups, terms, held):
    monkeypatch.setattr(divergence, "GROUPS", groups)
    monkeypatch.setattr(divergence, "TERMS", terms)
    monkeypatch.setattr(divergence, "HELD", held)
    pick = random.Random(1)
    rows = [(text, pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", "Ä", "", None, "d"])) for text in made_up_texts(2, 150)]
    rows += [(None, "en", "silent"), ("only here", "xx", "one"), ("nor here", "xx", "two")]
    table = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1)).repartition(5)
    found = divergence.source_divergence(table, "text", "lang", "source", 10, 4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 10, 4)
    assert divergence.source_divergence(table.limit(0), "text", "lang", "source").count() == 0


def plain_search(documents, items, k):
    held = [(key, found) for key, text in documents if key is not None and (found := Counter(LETTERS_AND_DIGITS.findall(lowered(text))))]
    n, total = len(held), sum(sum(found.values()) for _, found in held)
    df = Counter(term for _, found in held for term in found)
    out = []
    for item, text in items:
        scored = []
        for key, found in held:
            m = 75 + 25 * sum(found.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 12 * m))
                for t in LETTERS_AND_DIGITS.findall(lowered(text))
                if found[t]
            )
            if score > 0:
                scored.append((-score, key))
        out += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k])]
    return out


@pytest.mark.parametrize("block, cells", [(16_000_000, 4_000_000), (60, 50)])
def test_search_finds_the_best_documents(spark, monkeypatch, block, cells):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    documents = [(3 * key + 1, text) for key, text in enumerate(made_up_texts(3, 120))] + [(None, "alpha beta")]
    items = [(1, "Alpha alpha W3 été"), (2, None), (3, "nothing known"), (4, "日本 x w1 w2 w3 w4"), (5, "beta"), (6, "gamma7 b"), (None, "x")]
    table = spark.createDataFrame(documents, "id long, text string").withColumn("key", F.lit("")).repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item long, text string")
    found = ranked_search.search(table, "id", "text", asked, "item", "text", 7)
    assert found.columns == ["item", "rank", "id", "score"]
    assert sorted(tuple(row) for row in found.collect()) == sorted(plain_search(documents, items[:-1], 7))
    assert ranked_search.search(table.limit(0), "id", "text", asked, "item", "text", 7).count() == 0
    assert ranked_search.search(table, "id", "text", asked.limit(0), "item", "text", 7).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 3, 17, 1000, 1025])
def test_shuffle_is_a_permutation_with_an_inverse(rows):
    shuffle = sharding.Shuffle(rows, 5)
    places = shuffle.places(np.arange(rows))
    assert sorted(places) == list(range(rows))
    assert (shuffle.rows_at(places) == np.arange(rows)).all()
    assert rows < 1000 or (np.abs(np.diff(places)) > 1).mean() > 0.9


def test_shards_are_even_and_alike_in_every_run(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN", 7)
    rows = [(k, f"t{k % 9}") for k in range(500)] + [(None, None)] * 300 + [(None, "x"), (7, None)]
    table = spark.createDataFrame(rows, "n long, `a.b` string").withColumns({"slot": F.lit("old"), "row_number": F.lit(0)})
    found = sharding.sharded(table, 7, seed=3)
    assert found.columns == ["n", "a.b", "row_number", "shard", "slot"]
    got = [tuple(row) for row in found.collect()]
    assert Counter((n, t) for n, t, *_ in got) == Counter(rows)
    sizes = Counter(shard for *_, shard, _ in got)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(shard, slot) for *_, shard, slot in got} == {(s, k) for s, n in sizes.items() for k in range(n)}
    again = [tuple(row) for row in sharding.sharded(table.repartition(9), 7, seed=3).collect()]
    assert Counter(again) == Counter(got)
    assert Counter(tuple(row) for row in sharding.sharded(table, 7, seed=4).collect()) != Counter(got)
    assert sharding.sharded(table.limit(0), 7).count() == 0
