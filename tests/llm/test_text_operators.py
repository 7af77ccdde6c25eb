"""The text operators on small rows made up for these tests, odd ones included."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cutover.llm import bpe, fingerprints, line_dedup, main_text, mixing, neighbours, quality, queries, shingle_links, token_counts, warc

ODD = ["", "<|endoftext|>", "a<|endoftext|> b", "  x  ", "͸ aₐ", "don't we'll", "x" * 5000, "ab" * 300 + " " * 500,
       "\r\n\t\x1c\x85\xa0 z", "日本語テスト🤖🤖", "é" * 33, "1²³½ x", "The cat sat on the mat. " * 40]


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    queries.share_package(spark)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.byte_bpe()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n))


def test_ids_counts_and_decoding_agree_with_the_library(spark, vocabulary, library):
    rows = [(k, text) for k, text in enumerate([*ODD, None, ODD[-1]])]
    texts = spark.createDataFrame(rows, "id int, text string")
    encode, decode = bpe.encoder(spark, vocabulary), bpe.decoder(spark, vocabulary)
    count = token_counts.token_counter(spark, vocabulary)
    found = texts.select("id", encode("text").alias("ids"), count("text").alias("n")).withColumn("back", decode("ids")).collect()
    assert len(found) == len(rows)
    for row in found:
        text = rows[row.id][1] or ""
        assert row.ids == library.encode(text, add_special_tokens=False).ids
        assert row.n == len(row.ids)
        assert row.back == text
    assert texts.limit(0).select(encode("text")).count() == 0


def test_whole_tokens_are_single_tokens(vocabulary, library):
    whole = sorted(token_counts.whole_tokens(vocabulary))
    assert len(whole) > 40_000
    assert all(len(library.encode(word).ids) == 1 for word in whole[::500])


def test_quality_is_learned_on_held_out_texts(spark):
    rows = [(k, words(k, 60) if k % 2 else " ".join([words(k, 1)] * 60), k % 2) for k in range(400)]
    table = spark.createDataFrame([*rows, (None, "x", 1), (401, None, None)], "id long, text string, good int")
    weights = quality.fit(table.where("id < 300"), table.select("id", "good"), "id", "text", "good")
    scored = table.where("id >= 300 and good is not null").withColumn("score", quality.scorer(spark, weights)("text")).collect()
    assert sum((row.score >= 0.5) == (row.good == 1) for row in scored) >= 0.95 * len(scored)
    assert not quality.fit(table.limit(0), table.limit(0), "id", "text", "good").any()


def test_fingerprints_match_plain_winnowing(spark):
    texts = {1: words(1, 80), 2: words(1, 80), 3: words(1, 40) + " " + words(2, 40), 4: "", 5: None, 6: "one two", 7: "é" * 200}
    table = spark.createDataFrame(list(texts.items()), "id int, text string")
    found = {r.id: r.fp for r in fingerprints.with_fingerprint(table, "text", "fp").collect()}
    assert found[1] == found[2] and not found[4] and not found[5] and len(found[6]) == 1 and found[7]
    window, gram = fingerprints.WINDOW, fingerprints.GRAM
    every = {r.at: r.h for r in _gram_hashes(spark, texts[1])}
    grams = [every[k] for k in range(80 - gram + 1)]
    plain = []
    for k in range(len(grams) - window + 1):
        low = min(grams[k : k + window])
        at = max(i for i in range(k, k + window) if grams[i] == low)
        if (low, at) not in plain:
            plain.append((low, at))
    assert [(x.hash, x.position) for x in found[1]] == plain
    near = fingerprints.with_fingerprint(table, "text", "a").where("id in (1, 3)")
    one, other = (near.where(F.col("id") == k).select(F.col("a").alias(f"f{k}")) for k in (1, 3))
    assert 0.1 < one.join(other).select(fingerprints.likeness(F.col("f1"), F.col("f3"))).first()[0] < 0.7


def test_halves_of_short_texts_share_hashes(spark):
    rows = [(f"{words(k, 8)} {words(100 + k, 8)}", f"{words(k, 8)} {words(200 + k, 8)}") for k in range(50)]
    table = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    assert all(r[0] > 0 for r in table.select(fingerprints.likeness(F.col("fa"), F.col("fb"))).collect())


def test_texts_without_spaces_match_at_any_offset(spark):
    pick = random.Random(3)
    han = "".join(chr(pick.randint(0x4E00, 0x9000)) for _ in range(200))  # made up for this test
    string = "".join(pick.choices("abcdefgh0123", k=200))
    rows = [(han, "新" + han), (string, "x" + string), (han, han + " a b c d e f g h i j k l"), (string, string + " a b c d e f g h i j k l")]
    table = fingerprints.with_fingerprint(fingerprints.with_fingerprint(spark.createDataFrame(rows, "a string, b string"), "a", "fa"), "b", "fb")
    assert all(r[0] > 0.8 for r in table.select(fingerprints.likeness(F.col("fa"), F.col("fb"))).collect())


def _gram_hashes(spark, text):
    """The packed hash of each four adjacent words, taken from hashes of the single words."""
    word = spark.createDataFrame(list(enumerate(text.split(" "))), "at int, w string").select("at", F.xxhash64("w").alias("h"))
    pairs = word.alias("a").join(word.alias("b"), F.expr("b.at = a.at + 1")).select("a.at", F.xxhash64("a.h", "b.h").alias("h"))
    fours = pairs.alias("a").join(pairs.alias("b"), F.expr("b.at = a.at + 2"))
    return fours.select("a.at", F.shiftrightunsigned(F.xxhash64("a.h", "b.h"), 33).alias("h")).collect()


def test_later_copies_of_passages_go(spark):
    sentence = lambda seed: words(seed, 9).capitalize() + ". "
    passage = "".join(sentence(k) for k in range(8))
    rows = [
        (1, sentence(100) + passage + sentence(101)),
        (2, sentence(102) + "\n" + passage + "\n" + sentence(103)),
        (3, passage.strip()),
        (4, sentence(0) + sentence(104)),
        (5, None),
        (6, ""),
        (None, sentence(105)),
        (4, sentence(0) + sentence(104)),
    ]
    table = spark.createDataFrame(rows, "id int, text string").withColumn("deleted_lines", F.lit("clash"))
    found = line_dedup.without_repeats(table, "id", "text").collect()
    assert len(found) == len(rows)
    left = {row.id: row.text for row in found}
    assert left[1] == rows[0][1] and left[4] == rows[3][1] and left[5] is None and left[6] == ""
    assert left[2].split() == (sentence(102) + sentence(103)).split()
    assert left[3] == ""
    assert line_dedup.without_repeats(table.limit(0), "id", "text").count() == 0


def test_passages_cut_anywhere_go(spark):
    rows = []
    for k in range(40):
        passage = words(k, 51) if k % 2 else " ".join(word[:2] for word in words(k, 51).split())
        rows += [(k, f"\x01 {words(100 + k, 30)} {passage} {words(200 + k, 30)}"), (1000 + k, f"\x01 {words(300 + k, 30)} {passage} {words(400 + k, 30)}")]
    found = {r.id: r.text for r in line_dedup.without_repeats(spark.createDataFrame(rows, "id int, text string"), "id", "text", 60).collect()}
    stay = []
    for key, text in rows:
        if key < 1000:
            assert found[key] == text
        else:
            left = found[key].split()
            assert left[:31] == text.split()[:31] and left[-30:] == text.split()[-30:]
            stay.append(len(left) - 61)
    # Only parts of lines stay, at either end of a passage: fewer than 8 words on average.
    assert max(stay) < 51 and sum(stay) < 2 * 8 * len(stay)


def plain_deletion(rows, least):
    """What is left of each text, and how many lines go, by comparing all runs of lines."""
    run = line_dedup.RUN
    lines = {key: re.split(line_dedup.END.replace(r"\p{Lu}", "[A-Z]"), text) for key, text in rows}
    seen, names = {}, {}
    for key in sorted(lines):
        for at in range(len(lines[key]) - run + 1):
            name = names[key, at] = tuple(line.strip() for line in lines[key][at : at + run])
            seen.setdefault(name, (key, at))
    often = {name for name, n in Counter(names.values()).items() if n > 1}
    out = {}
    for key, text in rows:
        firsts = [at for name, (doc, at) in seen.items() if doc == key and name in often]
        kept = {at + k for at in firsts for k in range(run)}
        gone = set()
        for at in range(len(lines[key]) - run + 1):
            doc, first = seen[names[key, at]]
            if (doc, first) != (key, at):
                gone |= {at + k for k in range(run)} - (kept if doc == key else set())
        starts = [0]
        for line in lines[key]:
            starts.append(starts[-1] + len(line) + 1)
        left, n, at = text, 0, len(lines[key]) - 1
        while at >= 0:
            end = at
            while at in gone:
                at -= 1
            if end > at and starts[end + 1] - starts[at + 1] >= least:
                left, n = left[: starts[at + 1]] + left[starts[end + 1] :], n + end - at
            at -= end == at
        out[key] = (left, n)
    return out


def test_repeats_are_those_of_all_runs(spark):
    pick = random.Random(11)
    parts = [words(k, 12).capitalize() + pick.choice([". ", "\n", " "]) for k in range(14)]
    rows = [(k, "".join(pick.choices(parts, k=pick.randint(1, 12)))) for k in range(60)]
    rows += [(100, "One sentence that comes again. " * 40), (101, "".join(parts[:3] * 9)), (102, "a b " * 300), (103, "".join(parts[:6] * 2))]
    found = {r.id: (r.text, r.deleted_lines) for r in line_dedup.without_repeats(spark.createDataFrame(rows, "id int, text string"), "id", "text").collect()}
    assert found == plain_deletion(rows, line_dedup.LEAST)
    assert found[100][0].count("One sentence") > 2


def test_texts_of_fewer_words_than_a_shingle_have_one():
    for texts, sizes in [([b"x"], [1]), ([b"", b"a b"], [0, 1]), ([b" "], [0]), ([b"a b c d e"], [2])]:
        hashes, text_of = shingle_links.shingles(texts, 4)
        assert [int((text_of == k).sum()) for k in range(len(texts))] == sizes
        assert len(hashes) == sum(sizes)


def test_links_are_those_of_all_pairs(spark):
    pick = random.Random(7)
    rows = []
    for group in range(12):
        base = words(group, 60 + 25 * group).split()
        for _ in range(6):
            copy = [pick.choice("xyz") if pick.random() < 0.012 * (group % 4) else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    # Many edited copies of one text; some are too far from it, and some of these have edited copies of their own.
    base = words(99, 150).split()
    for copy in range(120):
        edited = list(base) if copy % 5 else rows[-1][1].split()
        for _ in range(pick.randint(0, 6) if copy % 5 else 2):
            place = pick.randrange(len(edited))
            edited[place : place + 1] = pick.choice([[], [f"new{pick.randrange(40)}"], [edited[place]] * 2])
        rows.append((len(rows), " ".join(edited)))
    rows += [(len(rows) + k, t) for k, t in enumerate([None, "", "a b", "A  b", "a b c", " \n"])]
    found = {r.id: (r.n_shingles, r.component_id) for r in shingle_links.linked_documents(spark.createDataFrame(rows, "id long, text string"), "id", "text", 4, 0.85).collect()}
    sets = {}
    for k, text in rows:
        w = (text or "").lower().split()
        sets[k] = {tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
    links = [(a, b) for a, one in sets.items() for b, other in sets.items() if one and other and 100 * len(one & other) >= 85 * len(one | other)]
    label = {k: k for k in sets}
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert found == {k: (len(sets[k]), label[k]) for k in sets}


def test_compared_texts_are_chosen_without_shuffling_texts(spark):
    texts = spark.range(1000).select(F.col("id").alias("first"), F.concat(F.lit("text "), "id").alias("text"))
    pairs = spark.createDataFrame([(3, 5), (3, 64), (5, 999)], "doc_a long, doc_b long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = shingle_links._marked(texts, pairs)
        plan = marked._jdf.queryExecution().executedPlan().toString()
        found = {r["first"]: (r.is_centre, r.is_other) for r in marked.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    assert found == {3: (True, False), 5: (True, True), 64: (False, True), 999: (False, True)}


def test_mixture_meets_weights_and_passes_shortages_to_siblings(spark):
    rows = [(k, "web" if k % 4 else "books", f"s{k % 3}", 10) for k in range(6000)] + [(None, None, "s0", None)]
    table = spark.createDataFrame(rows, "id long, kind string, source string, tokens long").withColumn("copies", F.lit(9))
    mixed = mixing.mix(table, "id", F.col("tokens"), {"kind": F.col("kind"), "source": F.col("source")}, ({"web": 0.25, "books": 0.75, "(none)": 0.0001}, {}), 40_000)
    assert mixed.count() == len(rows)
    took = {r.kind: r.took for r in mixed.groupBy("kind").agg(F.sum(F.col("copies") * F.col("tokens")).alias("took")).collect()}
    assert math.isclose(took["books"], 30_000, rel_tol=0.01) and math.isclose(took["web"], 10_000, rel_tol=0.01)
    more = mixing.mix(table, "id", F.col("tokens"), {"kind": F.col("kind")}, ({"web": 0.01, "books": 0.99},), 80_000)
    took = {r.kind: r.took for r in more.groupBy("kind").agg(F.sum(F.col("copies") * F.col("tokens")).alias("took")).collect()}
    assert took["books"] == 15_000 * mixing.EPOCHS and math.isclose(took["web"], 80_000 - took["books"], rel_tol=0.01)


def test_archives_give_back_every_payload(spark, scratch):
    page = "<p>" + words(3, 40) + "</p>"
    rows = [(3, "http://a.example/x", page), (1, "http://a.example/y", page), (2, None, None), (4, "http://b.example/", "ü"), (5, "u", "ü"), (6, "v\r\nw", page + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    warc.write_archives(pages, f"{scratch}/archives")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(found) == len(rows)
    for k, _, html in rows:
        payload = (html or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (found[k].record_type, found[k].refers_to) == (("revisit", 1) if k == 3 else ("response", None))
        assert k == 3 or found[k].payload == payload
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_main_text_leaves_out_what_is_around_it(spark):
    body = "<article><h1>A &amp; B</h1><p>One<br>two\n  three<p>Four <b>five</b> is the last one here.</article>"
    html = f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy</div>{body}<div id='comments'><p>First!</p></div><footer>&copy; me</footer></body></html>"
    pages = spark.createDataFrame([(1, "http://a.example/1", html), (2, "http://a.example/2", None), (3, None, "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.with_main_text(pages, "url", "html", "text").collect()}
    assert found == {1: "A & B\nOne two three\nFour five is the last one here.", 2: "", 3: ""}


def test_class_names_do_not_cut_what_holds_the_article(spark):
    article = "<article class='post comments-open'><div class='with-sidebar'><p>All of this is the article.</p></div></article>"
    html = f"<html class='menu'><body class='sidebar has-sidebar'>{article}<div class='ad-1'>Buy</div></body></html>"
    pages = spark.createDataFrame([("http://a.example/1", html)], "url string, html string")
    assert main_text.with_main_text(pages, "url", "html", "text").first().text == "All of this is the article."


@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_main_text_holds_all_parts_of_an_article(spark, holder):
    lead, first, second = "A lead of some words.", "The longer first part. " * 6, "The shorter second part. " * 4
    links = "<div><a href='/1'>One more page</a> <a href='/2'>Another page</a></div>"
    parts = f"<h1>Heading</h1><p>{lead}</p><div class='body'><p>{first}</p></div><section class='more'><p>{second}</p></section>"
    html = f"<body><div class='site-footer'>All rights reserved</div>{links}<{holder} class='x'>{parts}</{holder}></body>"
    pages = spark.createDataFrame([("http://a.example/1", html)], "url string, html string")
    found = main_text.with_main_text(pages, "url", "html", "text").first().text
    assert found.split("\n") == ["Heading", lead, first.strip(), second.strip()]


def test_neighbours_reach_nine_tenths_of_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 24))
    vectors[100:160] = vectors[100]
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)] + [(1500, None), (1520, [0.0] * 24), (1540, [float("nan")] * 24), (1560, [None] * 24)]
    found = {}
    table = spark.createDataFrame(rows, "id long, v array<double>")
    for r in neighbours.nearest(table, "id", "v", F.col("id") % 20 == 0, 20).collect():
        assert math.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id], rel_tol=1e-9)
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    hits = 0
    for q in range(0, 1500, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:20]
        assert sorted(found[q]) == list(range(1, 21)) and len(set(found[q].values())) == 20
        hits += len(set(best) & set(found[q].values()))
    assert set(found) == set(range(0, 1500, 20)) and hits >= 0.9 * 20 * 75


def test_articles_stay_whole_where_hosts_differ(spark):
    para = lambda k: f"<p>{words(k, 30)}.</p>"
    pages = [(k, f"<body><div class='top'>Sign in</div><div>{para(k)}{para(k + 50)}</div></body>") for k in range(3)]
    pages += [(3, f"<body><div>Sign in</div><article><header><h1>Headline</h1></header>{para(9)}</article></body>")]
    aside = "".join(f"<{tag} class='{name}'>{words(k, 5)}</{tag}>" for k, (tag, name) in enumerate(
        [("div", "comment-list"), ("section", "comments-area"), ("div", "cookie-notice"), ("div", "ad-slot"), ("ul", "related-posts")]))
    pages += [(4, f"<body><article>{para(20)}{para(21)}{aside}</article></body>"), (5, f"<body><div class='menu-open'>{para(30)}</div></body>")]
    table = spark.createDataFrame([(k, "http://a.b/x", html, "_") for k, html in pages], "id int, url string, html string, _path string").withColumn("_host", F.lit(1))
    found = {r.id: r.text for r in main_text.with_main_text(table, "url", "html", "text").collect()}
    text = lambda *ks: "\n".join(words(k, 30) + "." for k in ks)
    assert found[0].endswith(text(0, 50)) and found[3] == "Headline\n" + text(9)
    assert found[4] == text(20, 21) and found[5] == text(30)


def test_deep_pages_take_linear_time():
    import time

    begun = time.perf_counter()
    page = main_text._Page("<div>word " * 20_000)
    assert page.extract(page.vote()[0]).count("word") == 20_000
    assert time.perf_counter() - begun < 5


def test_a_source_of_weight_0_is_left_out(spark):
    rows = [(k, "ab"[k % 2], 10) for k in range(200)]
    table = spark.createDataFrame(rows, "id long, source string, tokens long")
    copies = lambda weights: {r.source: r.n for r in mixing.mix(table, "id", F.col("tokens"), {"source": F.col("source")}, [weights]).groupBy("source").agg(F.sum("copies").alias("n")).collect()}
    assert copies({"a": 0.0}) == {"a": 0, "b": 200}
    assert copies({"a": 0.0, "b": 0.0}) == {"a": 0, "b": 0}
