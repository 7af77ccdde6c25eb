"""Crosswalk chain resolution against a brute-force walk."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cutover.operators.crosswalk import crosswalk_conflicts, rekey_resolved, resolve_chains

SCHEMA = "source_customer string, dest_customer string"


def brute_force(pairs):
    links = {}
    for s, d in set(pairs):
        if s is not None and d is not None:
            links.setdefault(s, set()).add(d)
    out = {}
    for start in {s for s, _ in pairs if s is not None}:
        cur, hops, seen = start, 0, {start}
        while True:
            targets = links.get(cur, set())
            if not targets:
                out[start] = (cur, hops, "RESOLVED")
                break
            if len(targets) > 1:
                out[start] = (None, hops, "CONFLICT")
                break
            (nxt,) = targets
            if nxt in seen:
                out[start] = (None, hops, "CYCLE")
                break
            seen.add(nxt)
            cur, hops = nxt, hops + 1
    return out


def resolved(spark, pairs):
    df = resolve_chains(spark.createDataFrame(pairs, SCHEMA))
    return {r.source_customer: (r.final_customer, r.hops, r.status) for r in df.collect()}


def test_chain_cycle_conflict_and_null_targets(spark):
    pairs = [
        ("a", "b"), ("b", "c"),          # chain a -> b -> c
        ("x", "y"), ("y", "x"),          # cycle
        ("p", "q"), ("q", "r"), ("r", "q"),  # tail into a cycle
        ("m", "n1"), ("m", "n2"),        # conflict at the start
        ("k", "m"),                      # conflict after one hop
        ("z", None), ("z", None),        # only NULL targets
        (None, "a"),
    ]
    got = resolved(spark, pairs)
    assert got == brute_force(pairs)
    assert got["a"] == ("c", 2, "RESOLVED")
    assert got["x"] == (None, 1, "CYCLE")
    assert got["p"] == (None, 2, "CYCLE")
    assert got["k"] == (None, 1, "CONFLICT")
    assert got["z"] == ("z", 0, "RESOLVED")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abcdefgh"), st.sampled_from(list("abcdefgh") + [None])), max_size=12))
def test_matches_brute_force(spark, pairs):
    assert resolved(spark, pairs) == brute_force(pairs)


def test_long_chain_and_long_cycle_by_doubling(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    ring = [(f"r{i:02d}", f"r{(i + 1) % 9:02d}") for i in range(9)] + [("t0", "t1"), ("t1", "r04")]
    pairs = chain + ring
    got = resolved(spark, pairs)
    assert got == brute_force(pairs)
    assert got["n000"] == ("n040", 40, "RESOLVED")
    assert got["t0"] == (None, 2 + 9 - 1, "CYCLE")


def test_conflicts_count_null_as_a_target(spark):
    df = spark.createDataFrame([("a", "1"), ("a", None), ("b", "2"), ("b", "2"), ("c", "3"), ("c", "4")], SCHEMA)
    got = {r.source_customer: (r.targets, r.rows) for r in crosswalk_conflicts(df).collect()}
    assert got == {"a": (2, 2), "c": (2, 2)}


def test_rekeying_follows_chains_and_never_multiplies_rows(spark):
    pairs = [("a", "b"), ("b", "c"), ("a", "b"), ("m", "1"), ("m", "2"), ("x", "y"), ("y", "x"), ("s", "t"), ("n", None), ("v", None), ("v", "w")]
    rows = [("a", 1), ("a", 1), ("b", 2), ("m", 3), ("x", 4), ("s", 5), ("n", 6), ("q", 7), (None, 8), ("v", 9)]
    got = rekey_resolved(spark.createDataFrame(rows, "customer_no string, n int"), "customer_no", spark.createDataFrame(pairs, SCHEMA))
    assert got.columns == ["source_customer", "resolution", "one_hop_differs", "customer_no", "n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[4]) == [
        ("a", "RESOLVED", True, "c", 1),
        ("a", "RESOLVED", True, "c", 1),
        ("b", "RESOLVED", False, "c", 2),
        ("m", "CONFLICT", True, "m", 3),
        ("x", "CYCLE", True, "x", 4),
        ("s", "RESOLVED", False, "t", 5),
        ("n", "RESOLVED", False, "n", 6),
        ("q", None, False, "q", 7),
        (None, None, False, None, 8),
        ("v", "RESOLVED", True, "w", 9),  # its row without a target keeps the old number in one hop
    ]
