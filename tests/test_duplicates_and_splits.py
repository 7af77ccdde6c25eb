"""Duplicate resolution and key-based splits, with hand-sized and generated inputs."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cutover.functions import fills
from cutover.operators import split
from cutover.operators.disposition import by_source
from cutover.operators.duplicates import disambiguate, duplicate_flag, flag_repeated, id_key, null_duplicates
from test_rules import broadcasts


def test_fill_then_disambiguate(spark):
    # Made-up customer names for the test.
    df = spark.createDataFrame([("1", "ACME TRADING"), ("2", "ACME TRADING"), ("3", None)], "customer_no string, short_name string")
    out = disambiguate(fills.backfill(df, "short_name", "customer_no"), "short_name", "customer_no")
    assert sorted(r.short_name for r in out.collect()) == ["3", "ACME TRADI_1", "ACME TRADI_2"]


def test_disambiguate_with_null_key_keeps_prefix_and_null_names_stay(spark):
    df = spark.createDataFrame([(None, "LONG NAME HERE"), ("2", "LONG NAME HERE"), ("3", None), ("4", None)], "k string, n string")
    out = sorted(str(r.n) for r in disambiguate(df, "n", "k").collect())
    assert out == ["LONG NAME ", "LONG NAME _2", "None", "None"]


def test_null_duplicates_concatenated_key(spark):
    df = spark.createDataFrame(
        [("P", "1"), ("P", "1"), ("P", "2"), (None, "1"), (None, "1"), ("AB", "C"), ("A", "BC")], "n string, v string"
    )
    out = null_duplicates(df, ["n", "v"], id_key(F.col("n"), F.col("v")))
    got = Counter((r.n, r.v) for r in out.collect())
    assert got == Counter({(None, None): 4, ("P", "2"): 1, (None, "1"): 2})


def test_duplicate_flag_with_separator_tells_pairs_apart(spark):
    df = spark.createDataFrame([("AB", "C"), ("A", "BC"), ("X", "1"), ("X", "1"), (None, "1")], "n string, v string")
    out = duplicate_flag(df, id_key(F.col("n"), F.col("v"), "_"), "flag")
    got = Counter((r.n, r.v, r.flag) for r in out.collect())
    assert got == Counter({("AB", "C", "NO"): 1, ("A", "BC", "NO"): 1, ("X", "1", "YES"): 2, (None, "1", "NO"): 1})


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y", None])), max_size=25))
def test_flag_repeated_matches_counting(spark, pairs):
    df = spark.createDataFrame(pairs, "p string, q string")
    out = flag_repeated(df, {"fp": F.col("p"), "fq": F.col("q")})
    assert out.count() == len(pairs)
    cp = Counter(p for p, _ in pairs)
    cq = Counter(q for _, q in pairs)
    for r in out.collect():
        assert r.fp == (r.p is not None and cp[r.p] >= 2)
        assert r.fq == (r.q is not None and cq[r.q] >= 2)


def test_split_by_baseline_and_upload(spark):
    combined = spark.createDataFrame([("1",), ("2",), (None,)], "k string")
    keys = spark.createDataFrame([("1",), ("1",), (None,)], "key_value string")
    by_base = Counter((r.k, r.origin) for r in split.split_by_baseline(combined, "k", keys).collect())
    assert by_base == Counter({("1", "data1"): 1, ("2", "data2"): 1, (None, "data2"): 1})
    by_up = Counter((r.k, r.origin) for r in split.split_by_upload(combined, "k", keys).collect())
    assert by_up == Counter({("1", "data2"): 1, ("2", "data1"): 1, (None, "data1"): 1})


def test_split_by_two_lists(spark):
    combined = spark.createDataFrame([("1",), ("2",), ("3",), (None,)], "k string")
    base = spark.createDataFrame([("1",), ("2",)], "key_value string")
    mapped = spark.createDataFrame([("2",), ("2",), (None,)], "dest string")
    got = {r.k: (r.in_baseline, r.in_crosswalk) for r in split.split_by_two_lists(combined, "k", base, mapped).collect()}
    assert got == {"1": (True, False), "2": (True, True), "3": (False, False), None: (False, False)}


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.sampled_from(["1", "2", "3", "4", None]), max_size=20),
    st.lists(st.sampled_from(["1", "2", "5", None]), max_size=10),
)
def test_split_partitions_its_input(spark, combined_keys, listed):
    combined = spark.createDataFrame([(k,) for k in combined_keys], "k string")
    keys = spark.createDataFrame([(k,) for k in listed], "key_value string")
    tagged = split.split_by_baseline(combined, "k", keys).collect()
    assert Counter(r.k for r in tagged) == Counter(combined_keys)
    listed_set = {k for k in listed if k is not None}
    for r in tagged:
        assert r.origin == ("data1" if r.k in listed_set else "data2")


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", "c", None]), st.sampled_from(["x", "y", None])), max_size=30))
def test_flag_repeated_with_hot_values_matches_counting(spark, pairs):
    df = spark.createDataFrame(pairs, "p string, q string")
    out = flag_repeated(df, {"fp": F.col("p"), "fq": F.col("q")}, hot_share=0.2, min_hot_rows=3)
    assert out.count() == len(pairs)
    cp = Counter(p for p, _ in pairs)
    cq = Counter(q for _, q in pairs)
    for r in out.collect():
        assert r.fp == (r.p is not None and cp[r.p] >= 2)
        assert r.fq == (r.q is not None and cq[r.q] >= 2)


def test_key_lists_are_never_broadcast(spark):
    rows = spark.sql("SELECT CAST(id AS STRING) AS k FROM range(20)")
    assert broadcasts(split.split_by_upload(rows, "k", rows)) == []
    assert broadcasts(split.split_by_two_lists(rows, "k", rows, rows)) == []


def test_outcomes_of_target_keys_are_never_broadcast(spark):
    sources = spark.sql("SELECT CAST(id AS STRING) AS source_key FROM range(20)")
    targets = sources.withColumn("key_value", F.col("source_key"))
    outcomes = targets.select("key_value", F.lit("GOOD").alias("outcome"))
    assert broadcasts(by_source(sources, targets, outcomes, ["GOOD", "GONE"], "GONE", "OUT")) == []
