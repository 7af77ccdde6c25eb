"""Reconciliation: completeness, column exceptions, marker, sample and plan shape."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from cutover.operators.controls import exception_share
from cutover.operators.quality import rows_not_in
from cutover.operators.reconcile import NO_EXCEPTIONS, Reconciliation

SCHEMA = "k string, v string"


def rec(spark, expected, actual, schema=SCHEMA):
    return Reconciliation(spark.createDataFrame(expected, schema), spark.createDataFrame(actual, schema), "k")


def exceptions(r):
    return Counter(tuple(x) for x in r.exceptions().collect())


def counts(r):
    return {x.area: x["count"] for x in r.completeness_counts().collect()}


def test_completeness_counts_with_repeats_and_null_keys(spark):
    r = rec(spark, [("1", "a"), ("1", "a"), ("2", "a"), (None, "a")], [("1", "a"), ("3", "a"), (None, "a")])
    assert counts(r) == {
        "CORRECTLY_MIGRATED": 2,
        "IN_SCOPE_NOT_MIGRATED": 1,
        "MIGRATED_NOT_IN_SCOPE": 1,
        "ACTUAL_ROWS": 3,
        "EXPECTED_ROWS": 4,
    }
    assert [x.k for x in r.missing_keys().collect()] == ["2"]
    assert [x.k for x in r.unexpected_keys().collect()] == ["3"]
    assert r.migrated_rows().count() == 2


def test_null_key_on_one_side_counts_once(spark):
    r = rec(spark, [(None, "a"), (None, "b")], [("1", "a")])
    assert [x.k for x in r.missing_keys().collect()] == [None]
    assert counts(r)["CORRECTLY_MIGRATED"] == 0


def test_completeness_counts_of_empty_inputs_are_zero(spark):
    r = rec(spark, [], [])
    assert counts(r) == {a: 0 for a in counts(r)} and len(counts(r)) == 5


def test_exceptions_null_equals_null(spark):
    r = rec(spark, [("1", "a"), ("2", None), ("3", None)], [("1", "b"), ("2", None), ("3", "c")])
    assert exceptions(r) == Counter({("1", "v", "a", "b"): 1, ("3", "v", None, "c"): 1})


def test_any_matching_actual_row_hides_a_mismatch(spark):
    assert exceptions(rec(spark, [("1", "a")], [("1", "a"), ("1", "b")])) == Counter()


def test_repeated_expected_rows_count_once_and_actual_repeats_multiply(spark):
    r = rec(spark, [("1", "a"), ("1", "a")], [("1", "b"), ("1", "b")])
    assert exceptions(r) == Counter({("1", "v", "a", "b"): 2})


def test_clean_run_gives_marker_and_summary(spark):
    r = rec(spark, [("1", "a")], [("1", "a")])
    report = [tuple(x) for x in r.exception_report().collect()]
    assert report == [(NO_EXCEPTIONS,) * 4]
    assert r.exception_sample().count() == 0
    assert [tuple(x) for x in r.exception_summary().collect()] == [(NO_EXCEPTIONS, 1)]


def test_native_rendering_of_decimals_and_dates(spark):
    expected = spark.sql("SELECT '1' AS k, CAST(10.5 AS DECIMAL(20,2)) AS amount, DATE'2024-01-02' AS opened")
    actual = spark.sql("SELECT '1' AS k, CAST(10.50 AS DECIMAL(20,2)) AS amount, DATE'2024-01-03' AS opened")
    got = exceptions(Reconciliation(expected, actual, "k"))
    assert got == Counter({("1", "opened", "2024-01-02", "2024-01-03"): 1})


def test_numbers_of_different_types_are_compared_by_value(spark):
    expected = spark.sql("SELECT k, CAST(v AS DECIMAL(20,2)) AS v, 7 AS n FROM VALUES ('1', 10.5), ('2', 3.25) AS t(k, v)")
    actual = spark.sql("SELECT k, CAST(v AS DECIMAL(20,4)) AS v, 7L AS n FROM VALUES ('1', 10.5), ('2', 3.2501) AS t(k, v)")
    assert exceptions(Reconciliation(expected, actual, "k")) == Counter({("2", "v", "3.2500", "3.2501"): 1})


def test_sample_keeps_first_rows_per_column(spark):
    expected = [(f"{i:03d}", "a") for i in range(150)]
    actual = [(f"{i:03d}", "b") for i in range(150)]
    sample = rec(spark, expected, actual).exception_sample().collect()
    assert len(sample) == 100
    assert sorted(x.k for x in sample) == [f"{i:03d}" for i in range(100)]


def _except_definition(expected, actual):
    """Brute force: per key, expected values no actual row carries, with every actual row."""
    keys_in_actual = {k for k, _ in actual if k is not None}
    pairs = {(k, v) for k, v in expected if k is not None and k in keys_in_actual}
    remaining = pairs - {(k, v) for k, v in actual}
    out = Counter()
    for k, v in remaining:
        for ak, av in actual:
            if ak == k:
                out[(k, "v", v, av)] += 1
    return out


@settings(max_examples=20, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["1", "2", "3", None]), st.sampled_from(["a", "b", None])), max_size=12),
    st.lists(st.tuples(st.sampled_from(["1", "2", "4", None]), st.sampled_from(["a", "c", None])), max_size=12),
)
def test_exceptions_equal_the_except_definition(spark, expected, actual):
    assert exceptions(rec(spark, expected, actual)) == _except_definition(expected, actual)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["1", "2", None]), st.sampled_from(["a", "b", None])), max_size=10))
def test_a_table_reconciled_with_itself_is_clean(spark, rows_):
    assert exceptions(rec(spark, rows_, rows_)) == Counter()


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange")


def test_shuffles_do_not_grow_with_the_column_count(spark):
    def wide(n):
        cols = ", ".join(f"CAST(id % {i + 2} AS STRING) AS c{i}" for i in range(n))
        return spark.sql(f"SELECT CAST(id AS STRING) AS k, {cols} FROM range(20)")

    few = Reconciliation(wide(2), wide(2), "k").exceptions()
    many = Reconciliation(wide(30), wide(30), "k").exceptions()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert _exchanges(few) == _exchanges(many)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _broadcast_schemas(node):
    own = [node.schema().simpleString()] if node.nodeName() == "BroadcastExchange" else []
    children = node.children()
    return own + [s for i in range(children.size()) for s in _broadcast_schemas(children.apply(i))]


def _broadcasts(spark, df):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _broadcast_schemas(df._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def _wide_rows(spark):
    cols = ", ".join(f"CAST(id AS STRING) AS c{i}" for i in range(30))
    return spark.sql(f"SELECT CAST(id AS STRING) AS k, {cols} FROM range(20)")


def test_whole_rows_are_never_broadcast(spark):
    rows = _wide_rows(spark)
    found = _broadcasts(spark, Reconciliation(rows, rows, "k").exceptions())
    assert [s for s in found if "array" in s] == []


def test_keys_of_migrated_rows_are_never_broadcast(spark):
    rows = _wide_rows(spark)
    assert _broadcasts(spark, Reconciliation(rows, rows, "k").migrated_rows()) == []


def test_keys_of_exception_shares_are_never_broadcast(spark):
    rows = _wide_rows(spark)
    found = rows.selectExpr("k", "'c1' AS column_name")
    shares = exception_share(found, rows, rows, "k", "c0")
    assert [s for s in _broadcasts(spark, shares) if "__k" in s] == []


def test_keys_of_rows_not_in_a_table_are_never_broadcast(spark):
    rows = _wide_rows(spark)
    assert _broadcasts(spark, rows_not_in(rows, "c1", rows, "k")) == []


def test_building_reports_runs_no_job(spark):
    r = rec(spark, [("1", "a")], [("1", "b")])
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    r.exceptions(), r.exception_report(), r.exception_sample(), r.completeness_counts(), r.migrated_rows()
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_numeric_keys_get_a_text_report(spark, scratch):
    from cutover.sources import sinks

    e = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    clean = Reconciliation(e, e, "k")
    assert [tuple(x) for x in clean.exception_report().collect()] == [(NO_EXCEPTIONS,) * 4]
    paths = sinks.write_reconciliation(clean, f"{scratch}/clean")
    assert [tuple(x) for x in spark.read.parquet(paths.report).collect()] == [(NO_EXCEPTIONS,) * 4]
    a = spark.createDataFrame([(1, "x"), (2, "b")], "k bigint, v string")
    report = Reconciliation(e, a, "k").exception_report()
    assert report.schema["k"].dataType.simpleString() == "string"
    assert [tuple(x) for x in report.collect()] == [("1", "v", "a", "x")]
