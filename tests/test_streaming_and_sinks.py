"""Upload streams survive restarts; writers overwrite and publish."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cutover.operators.reconcile import Reconciliation
from cutover.sources import sinks
from cutover.streaming import uploads as U

T0 = dt.datetime(2026, 7, 3, 18, 0, 0)


def write_upload_files(spark, folder, batches):
    for i, rows_ in enumerate(batches):
        spark.createDataFrame(rows_, U.UPLOAD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def upload_rows():
    # Made-up upload log: batch 1 re-runs two hours later, one late row days after.
    first = [
        ("ACCOUNT", "A1", 1, T0, "f1"),
        ("ACCOUNT", "A2", 1, T0 + dt.timedelta(minutes=5), "f1"),
        ("CUSTOMER", "C1", 1, T0, "f1"),
    ]
    rerun = [
        ("ACCOUNT", "A1", 1, T0 + dt.timedelta(hours=2), "f1"),
        ("ACCOUNT", "A9", 2, T0 + dt.timedelta(hours=3), "f2"),
    ]
    late = [("ACCOUNT", "A2", 1, T0 + dt.timedelta(days=3), "f1"), ("ACCOUNT", "A3", 2, T0 - dt.timedelta(hours=1), "f2")]
    return [first, rerun, late]


def core_tables(spark):
    account = spark.createDataFrame(
        [("A1", "c1"), ("A1", "c1"), ("A2", "c2"), ("A3", "c3"), ("A4", "c4")], "cust_ac_no string, cust_no string"
    )
    customer = spark.createDataFrame([("C1",)], "customer_no string")
    return account, customer


def test_batch_landing_restarts_without_double_counting(spark, scratch):
    account, customer = core_tables(spark)
    landed = U.target_keys(customer, account)
    files = upload_rows()
    write_upload_files(spark, f"{scratch}/log", files[:2])
    out, ck = f"{scratch}/latest", f"{scratch}/ck"
    U.run_batch_landing(U.read_uploads(spark, f"{scratch}/log/*", files_per_trigger=1), landed, out, ck).awaitTermination()
    write_upload_files(spark, f"{scratch}/log", files)
    U.run_batch_landing(U.read_uploads(spark, f"{scratch}/log/*", files_per_trigger=1), landed, out, ck).awaitTermination()
    got = {(r.batch_id, r.entity): tuple(r)[2:] for r in spark.read.parquet(out).collect()}
    assert got == {
        (1, "ACCOUNT"): (2, 2, T0, T0 + dt.timedelta(days=3)),
        (1, "CUSTOMER"): (1, 1, T0, T0),
        (2, "ACCOUNT"): (2, 1, T0 - dt.timedelta(hours=1), T0 + dt.timedelta(hours=3)),
    }


def test_uploaded_accounts_are_emitted_once_across_restarts(spark, scratch):
    account, _ = core_tables(spark)
    files = upload_rows()
    write_upload_files(spark, f"{scratch}/log", files[:1])
    out, ck = f"{scratch}/accounts", f"{scratch}/ck"
    U.run_uploaded_accounts(U.read_uploads(spark, f"{scratch}/log/*"), account, out, ck).awaitTermination()
    write_upload_files(spark, f"{scratch}/log", files)
    U.run_uploaded_accounts(U.read_uploads(spark, f"{scratch}/log/*"), account, out, ck).awaitTermination()
    got = sorted(r.cust_ac_no for r in spark.read.parquet(out).collect())
    assert got == ["A1", "A1", "A2", "A3"]


def test_write_split_overwrites_each_origin(spark, scratch):
    df = spark.createDataFrame([("1", "data1"), ("2", "data2")], "k string, origin string")
    sinks.write_split(df, f"{scratch}/split")
    sinks.write_split(df.where(F.col("k") == "2"), f"{scratch}/split")
    assert sinks.read_split_part(spark, f"{scratch}/split", "data2").count() == 1
    assert spark.read.parquet(f"{scratch}/split").count() == 1


def test_reconciliation_writer_and_catalog(spark, scratch):
    e = spark.createDataFrame([("1", "a"), ("2", "b")], "k string, v string")
    a = spark.createDataFrame([("1", "x"), ("3", "b")], "k string, v string")
    sinks.ensure_database(spark, "audit_test", f"{scratch}/db")
    paths = sinks.write_reconciliation(Reconciliation(e, a, "k", table_name="T"), f"{scratch}/reports", "audit_test")
    assert [tuple(r) for r in spark.read.parquet(paths.report).collect()] == [("1", "v", "a", "x")]
    assert spark.table("audit_test.t_grouped").collect()[0]["count"] == 1
    assert spark.table("audit_test.t_completeness_counts").count() == 5
    sinks.write_reconciliation(Reconciliation(e, e, "k", table_name="T"), f"{scratch}/reports", "audit_test")
    assert [tuple(r) for r in spark.table("audit_test.t_grouped").collect()] == [("NO EXCEPTIONS", 1)]
    assert spark.table("audit_test.t_sample").count() == 0


def test_append_modes_add_rows(spark, scratch):
    df = spark.createDataFrame([("1",)], "k string")
    sinks.write_dataset(df, f"{scratch}/p")
    sinks.write_dataset(df, f"{scratch}/p", mode="append")
    assert spark.read.parquet(f"{scratch}/p").count() == 2
    sinks.ensure_database(spark, "append_test", f"{scratch}/db")
    sinks.publish(df, "append_test", "T")
    sinks.publish(df, "append_test", "T", mode="append")
    assert spark.table("append_test.t").count() == 2
    sinks.write_dataset(df.union(df).union(df), f"{scratch}/fixed", files=2)
    assert len([f for f in os.listdir(f"{scratch}/fixed") if f.endswith(".parquet")]) == 2
