"""Checks before a run and jobs after an audit, on rows worked out by hand and on the smallest tables."""

import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cutover.operators.components import connected
from cutover.operators.controls import compare_exceptions
from cutover.operators.disposition import by_source, first_outcome, key_flags
from cutover.operators.fanout import RowsMultiplied, extra_rows
from cutover.operators.lookup import CodeMapConflict, CodeMaps, remap
from cutover.operators.skew import grid_join
from cutover.plans import audit, followups, prechecks
from cutover.session import work_root
from cutover.sources.tables import TableSet

TABLES = ["legacy_customer", "legacy_account", "core_customer", "core_account", "customer_xwalk", "baseline_key",
          "upload_key", "code_map", "class_map", "account_class", "status_gl"]


def test_an_applied_repair_load_leaves_nothing_to_repair(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    tables = TableSet(spark, source)
    load = followups.account_repair_load(spark, source, f"{scratch}/first")
    assert {r.action for r in load.select("action").distinct().collect()} == {"INSERT", "UPDATE"}
    reasons = spark.read.parquet(f"{scratch}/first/quarantine")
    assert reasons.where("reason IS NULL").count() == 0 and "action" not in reasons.columns
    repaired = followups.apply_repairs(tables.core_account, load, "cust_ac_no")
    assert repaired.columns == tables.core_account.columns
    for name in TABLES:
        (repaired if name == "core_account" else tables.read(name)).write.parquet(f"{scratch}/tables/{name}.parquet")
    assert followups.account_repair_load(spark, f"{scratch}/tables", f"{scratch}/second").count() == 0


def test_repairs_and_what_stands_in_their_way(spark):
    schema = "k string, v int"
    expected = spark.createDataFrame([("new", 1), ("new", 1), ("wrong", 2), ("right", 3), (None, 4), ("torn", 5), ("torn", 6), ("old", 7)], schema)
    core = spark.createDataFrame([("wrong", 0), ("right", 3), ("old", 0)], schema)
    found = followups.repair_rows(expected, core, core.where("k != 'old'"), core.where("k = 'wrong'"), "k")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(
        map(str, [(None, "INSERT", "new", 1), (None, "UPDATE", "wrong", 2), (None, None, "right", 3), ("NO_KEY", None, None, 4),
                  ("SEVERAL_ROWS", None, "torn", 5), ("SEVERAL_ROWS", None, "torn", 6), ("NOT_COMPARED", None, "old", 7)])
    )


def test_each_source_key_has_its_first_outcome(spark):
    lists = {name: (spark.createDataFrame([(k,) for k in keys], "id string"), "id") for name, keys in {"bad": ["t1", "t1", None], "there": ["t1", "t2", "t3"]}.items()}
    outcomes = key_flags(lists).select("key_value", first_outcome({"BAD": F.col("bad"), "GOOD": F.col("there")}, "GONE").alias("outcome"))
    sources = spark.createDataFrame([(k,) for k in ["a", "a", "b", "c", None, None, "d"]], "source_key string")
    targets = spark.createDataFrame([("a", "t2"), ("a", "t1"), ("a", "t1"), ("b", "t3"), ("c", "t9"), (None, None), ("x", "t1")], "source_key string, key_value string")
    got = {r.source_key: (r.source_rows, r.disposition) for r in by_source(sources, targets, outcomes, ["BAD", "GOOD", "GONE"], "GONE", "OUT").collect()}
    assert got == {"a": (2, "BAD"), "b": (1, "GOOD"), "c": (1, "GONE"), None: (2, "GONE"), "d": (1, "OUT")}


def test_runs_compared_as_sets_of_pairs(spark):
    schema = "k string, column_name string, expected_value string, actual_value string"
    earlier = spark.createDataFrame([("1", "a", "x", None), ("1", "a", "x", None), ("1", "b", "x", "y"), ("2", "a", "x", "y"), ("3", "a", "x", "y")], schema)
    current = spark.createDataFrame([("1", "a", "x", None), ("2", "a", "x", "y"), ("2", "a", "x", "z"), ("4", "a", None, "y"), ("3", "a", "y", "x")], schema)
    found = lambda one, other: {(r.k, r.column_name): r.status for r in compare_exceptions(one, other, "k").collect()}
    assert found(earlier, current) == {("1", "a"): "REMAINS", ("1", "b"): "FIXED", ("2", "a"): "CHANGED", ("3", "a"): "CHANGED", ("4", "a"): "NEW"}
    assert set(found(earlier, earlier).values()) == {"REMAINS"}
    swap = {"FIXED": "NEW", "NEW": "FIXED"}
    assert found(current, earlier) == {k: swap.get(v, v) for k, v in found(earlier, current).items()}


def test_batch_outcomes_add_up_and_take_the_compared_columns(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    every = followups.upload_batch_audit(spark, folder, f"{scratch}/run")
    parts = "not_landed_keys + unexpected_keys + faulty_keys + clean_keys"
    assert every.where(f"uploaded_keys != {parts}").count() == 0 and every.where("faulty_keys > 0").count() > 0
    faulty = every.agg(F.sum("faulty_keys")).first()[0]
    columns = {"CUSTOMER": ["language"], "ACCOUNT": ["ac_open_date"]}
    few = followups.upload_batch_audit(spark, folder, f"{scratch}/run", columns)
    assert few.agg(F.sum("faulty_keys")).first()[0] < faulty
    reported = spark.read.parquet(f"{scratch}/run/account/exceptions").select("column_name").distinct().collect()
    assert {r.column_name for r in reported} <= {"ac_open_date", "NO EXCEPTIONS"}


# Codes made up for this test: what CSV readers like to change.
ODD_CODES = [("001", "1 "), (" x", 'say "hi"'), ("a,b", "two\nlines"), ("crlf", "two\r\nlines"), ("back\\slash", "#"), ("Ä", "ä"), ("null", "NULL"), ("none", None), ("#c", "'")]


def _csv(path, rows):
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    with open(path, "w", newline="") as out:
        out.write("src_code,dst_code\n" + "".join(f"{quoted(a)},{quoted(b)}\n" for a, b in rows))
    return path


def test_code_maps_from_csv_keep_every_character(spark, data_dir, scratch):
    files = {"BRANCH": _csv(f"{scratch}/b.csv", [*ODD_CODES, ODD_CODES[0], (None, "x"), ("both", None), ("both", "z"), ("gone", "")]), "CCY": _csv(f"{scratch}/c.csv", [("001", "NGN")])}
    found = prechecks.load_code_maps(spark, files, f"{scratch}/maps")
    rows = [tuple(r) for r in found.collect()]
    assert sorted(rows, key=str) == sorted([("BRANCH", a, b) for a, b in [*ODD_CODES, ("both", "z"), ("gone", None)]] + [("CCY", "001", "NGN")], key=str)
    torn = {**files, "CCY": _csv(f"{scratch}/d.csv", [("566", "NGN"), ("566", "XXX"), ("1", "2")])}
    with pytest.raises(CodeMapConflict, match="CCY '566'"):
        prechecks.load_code_maps(spark, torn, f"{scratch}/maps")
    assert {r.dst_code for r in spark.read.parquet(f"{scratch}/maps/quarantine").collect()} == {"NGN", "XXX"}
    assert spark.read.parquet(f"{scratch}/maps/code_map").count() == len(rows)


def test_transforms_take_another_code_map(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    maps = prechecks.load_code_maps(spark, {"CCY": _csv(f"{scratch}/c.csv", [("NGN", "ABC"), ("566", "ABC")])}, f"{scratch}/maps")
    assert maps.count() == 2
    tables = TableSet(spark, folder, {"code_map": f"{scratch}/maps/code_map"})
    expected = spark.read.parquet(audit.run_customer_transform(tables, f"{scratch}/expected"))
    assert expected.where("limit_ccy = 'ABC'").count() > 0 and expected.where("limit_ccy = '566'").count() == 0


def test_only_text_takes_codes(spark):
    maps = CodeMaps(spark.createDataFrame([("D", "7", "8")], "domain string, src_code string, dst_code string"))
    with pytest.raises(TypeError, match="int"):
        remap(spark.createDataFrame([(7,)], "code int"), "code", maps.mapping("D"))


def test_forecast_equals_the_rows_that_a_join_adds(spark):
    left = spark.createDataFrame([(k,) for k in ["a", "a", "b", "c", None, "d"]], "k string")
    right = spark.createDataFrame([(k,) for k in ["a", "a", "a", "b", "c", "c", None, None, "e", "e"]], "r string")
    got = {r.key_value: (r.input_rows, r.lookup_rows, r.extra_rows) for r in extra_rows(left, "k", right, "r").collect()}
    assert got == {"a": (2, 3, 4), "c": (1, 2, 1)}
    assert left.join(right, left.k == right.r, "left").count() - left.count() == 5


def test_a_transform_can_refuse_to_multiply_rows(spark, data_dir, scratch):
    tables = TableSet(spark, os.path.join(data_dir, "sf0.01"))
    with pytest.raises(RowsMultiplied, match="CUSTOMER_REKEY"):
        audit.run_customer_transform(tables, f"{scratch}/expected", keep_rows=True)
    assert not os.path.exists(f"{scratch}/expected")


def test_hot_keys_meet_over_several_tasks(spark):
    left = spark.createDataFrame([("hot", k) for k in range(90)] + [("x", 1), ("y", 2), (None, 3)], "k string, l int")
    right = spark.createDataFrame([("hot", k) for k in range(70)] + [("x", 1), ("x", 2), (None, 3)], "k string, r int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = grid_join(left, right, "k", 0.01, 10).withColumn("task", F.spark_partition_id())
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert Counter((r.k, r.l, r.r) for r in rows) == Counter(tuple(r) for r in left.join(right, "k").select("k", "l", "r").collect())
    assert len({r.task for r in rows if r.k == "hot"}) == 4


def test_column_profile_agrees_with_single_counts(spark, data_dir):
    import duckdb

    folder = os.path.join(data_dir, "sf0.001")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in prechecks.column_profile(spark, folder).collect()}
    for table in ("legacy_customer", "legacy_account", "core_customer", "core_account"):
        source = f"'{folder}/{table}.parquet'"
        for column, kind in [row[:2] for row in duckdb.sql(f"DESCRIBE SELECT * FROM {source}").fetchall()]:
            top = f"(SELECT {column} AS v, count(*) AS n FROM {source} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)"
            text = f"count(*) FILTER (trim({column}, ' ') = ''), max(length({column})), (SELECT v FROM {top}), coalesce((SELECT n FROM {top}), 0)"
            sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}), {text if kind == 'VARCHAR' else 'NULL, NULL, NULL, NULL'} FROM {source}"
            assert found.pop((table, column)) == duckdb.sql(sql).fetchall()[0], (table, column)
    assert not found


def test_groups_follow_chains_and_shared_things(spark):
    chain = [(f"c{k:02d}", f"c{k + 1:02d}") for k in range(40)]
    star = [(f"s{k}", "hub") for k in range(50)]
    links = spark.createDataFrame([*chain, *star, ("x", "x"), (None, "x"), ("y", None)], "one string, other string")
    found = {r.node: r.label for r in connected(links).collect()}
    assert found == {f"c{k:02d}": "c00" for k in range(41)} | {n: "hub" for n in ["hub", *(f"s{k}" for k in range(50))]} | {"x": "x"}


def test_finished_groups_are_not_written_again_each_round(spark):
    root = Path(work_root(spark).removeprefix("file:"))
    written = lambda: sum(f.stat().st_size for f in root.rglob("*") if f.is_file())
    pairs = spark.range(20_000).selectExpr("'a' || id AS one", "'b' || id AS other")
    chain = spark.range(60).selectExpr("'c' || (100 + id) AS one", "'c' || (101 + id) AS other")
    before = written()
    found = connected(pairs.union(chain))
    assert found.where("label = 'c100'").count() == 61 and found.select("label").distinct().count() == 20_001
    assert written() - before < 3_000_000


def test_customers_are_grouped_only_through_known_numbers(spark, scratch):
    legacy = [("1", "NIN", "a"), ("2", "NIN", "a"), ("3", None, "a"), ("4", "NIN", None), ("1", "NIN", "a")]
    core = [("1", "BVN", "x", "3_data2"), ("7", None, None, "9_data2"), ("8", None, None, "9_data2"), ("9", None, None, None)]
    spark.createDataFrame(legacy, "customer_no string, unique_id_name string, unique_id_value string").write.parquet(f"{scratch}/legacy_customer.parquet")
    spark.createDataFrame(core, "customer_no string, unique_id_name string, unique_id_value string, ext_ref_no string").write.parquet(f"{scratch}/core_customer.parquet")
    spark.createDataFrame([("2", "9"), ("4", "none"), ("3", "none")], "source_customer string, dest_customer string").write.parquet(f"{scratch}/customer_xwalk.parquet")
    found = {f"{r.system}:{r.customer_no}": (r.group_id, r.members, r.core_members) for r in followups.customer_identity_groups(spark, scratch).collect()}
    person, other = ("CORE:9", 3, 1), ("CORE:1", 2, 1)
    assert found == {"LEGACY:1": person, "LEGACY:2": person, "CORE:9": person, "LEGACY:3": other, "CORE:1": other,
                     "LEGACY:4": ("LEGACY:4", 1, 0), "CORE:7": ("CORE:7", 1, 1), "CORE:8": ("CORE:8", 1, 1)}


def test_progress_goes_on_after_a_stop_and_corrects_hours(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    log = spark.read.parquet(f"{source}/upload_key.parquet")
    for name in ("legacy_customer", "legacy_account", "customer_xwalk", "code_map", "class_map", "account_class", "status_gl"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    middle = log.agg(F.median("batch_id")).first()[0]
    # The later batches arrive first.
    log.where(F.col("batch_id") > middle).write.parquet(f"{scratch}/upload_key.parquet")
    half = followups.cutover_progress(spark, scratch, f"{scratch}/run").agg(F.sum("new_keys")).first()[0]
    log.where(F.col("batch_id") <= middle).write.mode("append").parquet(f"{scratch}/upload_key.parquet")
    resumed = {tuple(r) for r in followups.cutover_progress(spark, scratch, f"{scratch}/run").collect()}
    assert resumed == {tuple(r) for r in followups.cutover_progress(spark, source).collect()}
    assert sum(r[2] for r in resumed) > half


def test_signoff_keeps_its_history_and_can_refuse(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = followups.cutover_signoff(spark, folder, database="signoff_test")
    failed = {(r.entity, r.control): r.found for r in first.where("NOT passed").collect()}
    assert first.count() == 12 and failed
    again = followups.cutover_signoff(spark, folder, failed, "signoff_test", must_pass=True)
    assert again.where("passed").count() == 12
    with pytest.raises(followups.SignoffRefused, match="found"):
        followups.cutover_signoff(spark, folder, database="signoff_test", must_pass=True)
    history = spark.table("signoff_test.cutover_signoff_history")
    assert history.count() == 36 and history.select("run_at").distinct().count() == 3
