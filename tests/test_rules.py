"""Hand-sized cases for filters, fills, text rules, code maps and lookups."""

import pytest

from cutover.functions import fills, text
from cutover.operators import scope
from cutover.operators.lookup import CodeMapConflict, CodeMaps, attach, lookup_replace, rekey, remap, remap_values


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_customer_scope_drops_nulls_and_excluded_branches(spark):
    df = spark.createDataFrame(
        [("1", "O", "001"), ("2", "O", "111"), ("3", "C", "001"), ("4", "O", None), ("5", None, "001"),
         ("6", "o", "001"), ("7", "O", "111 ")],
        "customer_no string, record_stat string, local_branch string",
    )
    kept = [r.customer_no for r in scope.customers_in_scope(df).collect()]
    assert sorted(kept) == ["1", "7"]


def test_account_scope_drops_term_deposits_and_null_types(spark):
    df = spark.createDataFrame(
        [("1", "S", "O", "001"), ("2", "Y", "O", "001"), ("3", None, "O", "001"), (None, "U", "O", "002")],
        "cust_ac_no string, account_type string, record_stat string, branch_code string",
    )
    kept = sorted(str(r.cust_ac_no) for r in scope.accounts_in_scope(df).collect())
    assert kept == ["1", "None"]


def test_merge_lines_cases(spark):
    long3 = "x" * 200
    df = spark.createDataFrame(
        [(1, "a", "b"), (2, "a", None), (3, None, "b"), (4, None, None), (5, None, long3), (6, "y" * 100, "z" * 10)],
        "id int, address_line2 string, address_line3 string",
    )
    out = dict(text.merge_lines(df, "address_line2", "address_line3").select("id", "address_line2").collect())
    assert out[1] == "a-b" and out[2] == "a" and out[3] == "-b" and out[4] is None
    assert len(out[5]) == 201
    assert len(out[6]) == 105


def test_merge_counts_characters_not_bytes(spark):
    df = spark.createDataFrame([("ọ" * 120, "b")], "l2 string, l3 string")
    merged = text.merge_lines(df, "l2", "l3").first().l2
    assert len(merged) == 105


def test_strip_chars_is_idempotent_and_keeps_spaces(spark):
    df = spark.createDataFrame([("<a> ~b;^",), ("<>~;^",), (None,)], "address1 string")
    once = text.strip_chars(df, "address1")
    twice = text.strip_chars(once, "address1")
    assert [r.address1 for r in once.collect()] == ["a b", "", None]
    assert once.collect() == twice.collect()


def test_fills(spark):
    df = spark.createDataFrame([("x", "1"), (None, "2"), ("y", None)], "t string, s string")
    assert [r.t for r in fills.repoint(df, "t", "s").collect()] == ["1", None, None]
    assert [r.t for r in fills.backfill(df, "t", "s").collect()] == ["x", "2", "y"]
    blanked = fills.blank(df, ["t"])
    assert blanked.schema["t"].dataType.simpleString() == "string"
    assert all(r.t is None for r in blanked.collect())
    assert [r.t for r in fills.set_constant(df, ["t"], "0").collect()] == ["0", "0", "0"]
    assert fills.copy_column(df, ["new"], "s").columns == ["t", "s", "new"]


def test_defaults_keep_empty_strings_and_reject_unknown_columns(spark):
    df = spark.createDataFrame([(None,), ("",), ("Y",)], "frozen string")
    assert [r.frozen for r in fills.with_defaults(df, {"frozen": "N"}).collect()] == ["N", "", "Y"]
    with pytest.raises(KeyError):
        fills.with_defaults(df, {"missing": "N"})


def test_names_resolve_case_insensitively(spark):
    df = spark.createDataFrame([("a", None)], "CUSTOMER_NO string, SHORT_NAME string")
    out = fills.backfill(df, "short_name", "customer_no")
    assert out.columns == ["CUSTOMER_NO", "SHORT_NAME"] and out.first().SHORT_NAME == "a"


def code_map(spark, rows_):
    return spark.createDataFrame(rows_, "domain string, src_code string, dst_code string")


def test_remap_is_one_hop_and_keeps_misses(spark):
    maps = CodeMaps(
        code_map(spark, [("D", "a", "b"), ("D", "b", "c"), ("D", "c", None), ("D", None, None), ("D", "a", "b")]),
        ["D"],
    )
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None)], "id int, v string")
    out = dict(remap(df, "v", maps.mapping("D")).collect())
    assert out == {1: "b", 2: "c", 3: None, 4: "d", 5: None}


def test_remap_fails_on_conflicting_targets(spark):
    maps = CodeMaps(code_map(spark, [("D", "a", "b"), ("D", "a", "c"), ("E", "x", "y")]), ["D", "E"])
    with pytest.raises(CodeMapConflict):
        maps.validate()
    df = spark.createDataFrame([("z",)], "v string")
    with pytest.raises(Exception, match="different targets"):
        remap(df, "v", maps.mapping("D")).collect()
    assert remap(df, "v", maps.mapping("E")).collect()[0].v == "z"


def test_remap_prefers_a_code_over_a_null_target(spark):
    maps = CodeMaps(code_map(spark, [("D", "a", "b"), ("D", "a", None)]), ["D"])
    df = spark.createDataFrame([("a",)], "v string")
    assert remap(df, "v", maps.mapping("D")).first().v == "b"
    with pytest.raises(CodeMapConflict):
        CodeMaps(code_map(spark, [("D", "a", "b"), ("D", "a", None)]), ["D"], null_is_code=True).validate()


def test_remap_exact_text(spark):
    maps = CodeMaps(code_map(spark, [("BRANCH", "023", "024"), ("COUNTRY", "NIG", "NGA")]))
    df = spark.createDataFrame([("023 ", "nig"), ("023", "NIG")], "b string, c string")
    out = remap(remap(df, "b", maps.mapping("BRANCH")), "c", maps.mapping("COUNTRY"))
    out = remap_values(out, "c", {"NGA": "NG", "CHN": "CHS"})
    assert rows(out, "b", "c") == [("023 ", "nig"), ("024", "NG")]


def test_rekey_keeps_old_key_on_miss_or_null_target(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3",), (None,)], "k string")
    xw = spark.createDataFrame([("1", "9"), ("2", None)], "source_customer string, dest_customer string")
    assert sorted(str(r.k) for r in rekey(df, "k", xw).collect()) == ["2", "3", "9", "None"]


def test_rekey_multiplies_on_repeated_sources(spark):
    df = spark.createDataFrame([("1",)], "k string")
    xw = spark.createDataFrame([("1", "8"), ("1", "9"), ("1", "9")], "source_customer string, dest_customer string")
    assert sorted(r.k for r in rekey(df, "k", xw).collect()) == ["8", "9", "9"]


def broadcasts(df):
    """The schemas of what the plan of ``df`` broadcasts."""

    def below(node):
        own = [node.schema().simpleString()] if node.nodeName() == "BroadcastExchange" else []
        children = node.children()
        return own + [s for i in range(children.size()) for s in below(children.apply(i))]

    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return below(df._jdf.queryExecution().executedPlan())
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")


def test_crosswalks_are_never_broadcast(spark):
    df = spark.createDataFrame([("1",)], "k string")
    xw = spark.createDataFrame([("1", "8")], "source_customer string, dest_customer string")
    assert broadcasts(rekey(df, "k", xw)) == []


def test_lookup_replace_miss_gives_null_and_repeats_count_once(spark):
    df = spark.createDataFrame([("1", "I"), ("1", "C"), ("5", "I"), (None, "I")], "account_class string, customer_type string")
    cmap = spark.createDataFrame(
        [("1", "I", "SAV"), ("1", "I", "SAV"), ("1", "C", "CUR")], "src_class string, customer_type string, dst_class string"
    )
    out = lookup_replace(df, cmap, {"account_class": "src_class", "customer_type": "customer_type"}, {"account_class": "dst_class"})
    assert out.count() == 4
    assert sorted(str(r.account_class) for r in out.collect()) == ["CUR", "None", "None", "SAV"]
    clash = cmap.unionByName(spark.createDataFrame([("1", "I", "CUR")], cmap.schema))
    out = lookup_replace(df, clash, {"account_class": "src_class", "customer_type": "customer_type"}, {"account_class": "dst_class"})
    with pytest.raises(Exception, match="different rows"):
        out.collect()


def test_attach_multiplies_and_misses_give_null(spark):
    acc = spark.createDataFrame([("A1", "c1"), ("A2", "c2"), ("A3", None)], "cust_ac_no string, cust_no string")
    cust = spark.createDataFrame([("c1", "I"), ("c1", "I")], "customer_no string, customer_type string")
    out = attach(acc, cust, "cust_no", "customer_no", {"customer_type": "customer_type"})
    assert out.columns == ["cust_ac_no", "cust_no", "customer_type"]
    got = sorted((r.cust_ac_no, r.customer_type) for r in out.collect() if r.customer_type)
    assert got == [("A1", "I"), ("A1", "I")]
    assert out.count() == 4


def test_code_map_csv_keeps_zeros_and_reads_empty_as_null(spark, scratch):
    from cutover.sources.tables import read_code_map_csv

    path = f"{scratch}/ccy.csv"
    with open(path, "w") as fh:
        fh.write("domain,src_code,dst_code\nCCY,566,NGN\nBRANCH,001,\n")
    df = read_code_map_csv(spark, path)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("BRANCH", "001", None), ("CCY", "566", "NGN")]


def test_salted_joins_equal_plain_joins(spark):
    from pyspark.sql import functions as F

    from cutover.operators.skew import hot_values

    # Made-up accounts: owner c1 holds most of them, c3 has no customer row.
    owners = ["c1"] * 40 + ["c2"] * 3 + ["c3"] * 2 + [None]
    acc = spark.createDataFrame([(f"A{i}", o) for i, o in enumerate(owners)], "cust_ac_no string, cust_no string")
    cust = spark.createDataFrame([("c1", "I"), ("c1", "I"), ("c2", "C")], "customer_no string, customer_type string")
    xw = spark.createDataFrame([("c1", "N1"), ("c2", None), ("c2", "N2")], "source_customer string, dest_customer string")
    hot = hot_values(acc, F.col("cust_no"), share=0.5, min_rows=10)
    assert [tuple(r) for r in hot.collect()] == [("c1", 4)]
    plain = attach(acc, cust, "cust_no", "customer_no", {"customer_type": "customer_type"})
    salted = attach(acc, cust, "cust_no", "customer_no", {"customer_type": "customer_type"}, hot=hot)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert salted.count() == 40 * 2 + 3 + 2 + 1
    plain_k = rekey(acc, "cust_no", xw)
    salted_k = rekey(acc, "cust_no", xw, hot=hot)
    assert sorted(map(tuple, salted_k.collect()), key=repr) == sorted(map(tuple, plain_k.collect()), key=repr)


def test_chained_salted_joins_reuse_the_salt(spark):
    from pyspark.sql import functions as F

    from cutover.operators.skew import hot_values

    # Made-up accounts: owner c1 holds most of them.
    owners = ["c1"] * 30 + ["c2"] * 4 + [None]
    acc = spark.createDataFrame([(f"A{i}", o) for i, o in enumerate(owners)], "cust_ac_no string, cust_no string")
    cust = spark.createDataFrame([("c1", "I"), ("c2", "C"), ("c2", "C")], "customer_no string, customer_type string")
    xw = spark.createDataFrame([("c1", "N1"), ("c1", "N9"), ("c2", None)], "source_customer string, dest_customer string")
    hot = hot_values(acc, F.col("cust_no"), share=0.5, min_rows=10)
    first = attach(acc, cust, "cust_no", "customer_no", {"customer_type": "customer_type"},
                   hot=hot, spread_by=["cust_ac_no"], salt_column="__s")
    assert "__s" in first.columns
    chained = rekey(first, "cust_no", xw, hot=hot, spread_by=["cust_ac_no"], salt_column="__s").drop("__s")
    plain = rekey(attach(acc, cust, "cust_no", "customer_no", {"customer_type": "customer_type"}), "cust_no", xw)
    assert sorted(map(tuple, chained.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert chained.count() == 30 * 2 + 4 * 2 + 1


def test_salted_joins_broadcast_only_the_hot_keys(spark):
    acc = spark.createDataFrame([("A1", "c1")], "cust_ac_no string, cust_no string")
    cust = spark.createDataFrame([("c1", "I")], "customer_no string, customer_type string")
    hot = spark.createDataFrame([("c1", 2)], "value string, salts long")
    sent = broadcasts(attach(acc, cust, "cust_no", "customer_no", {"customer_type": "customer_type"}, hot=hot))
    assert sent == ["struct<__hot:string,__salts:bigint>"]  # both sides use the same list


def test_hot_and_missing_keys_are_spread(spark):
    from pyspark.sql import functions as F

    from cutover.operators.skew import hot_values, salted_left_join

    # Made-up accounts: owner c1 has 400 of them, and 400 have no owner.
    acc = spark.range(800).select("id", F.when(F.col("id") < 400, "c1").alias("owner"))
    cust = spark.createDataFrame([("c1", "I")], "customer string, type string")
    hot = hot_values(acc, F.col("owner"), share=0.1, min_rows=10)
    joined = salted_left_join(acc, cust, "owner", "customer", hot, spread_by=["id"], salt_column="salt")
    salts = {r.owner: r.n for r in joined.groupBy("owner").agg(F.countDistinct("salt").alias("n")).collect()}
    assert joined.count() == 800 and joined.where("type = 'I'").count() == 400
    assert 30 < salts["c1"] <= 40 and salts[None] == 400


def test_drop_empty_rows_and_fill_nulls(spark):
    df = spark.createDataFrame([(None, None), ("a", None), (None, "b")], "x string, y string")
    assert scope.drop_empty_rows(df).count() == 2
    out = fills.fill_nulls(df, ["x", "y"], "-")
    assert sorted(tuple(r) for r in out.collect()) == [("-", "-"), ("-", "b"), ("a", "-")]
