"""End-to-end jobs: stage folders, reruns, the command line, and plan shape over the real tables."""

import os

from pyspark.sql import functions as F

from cutover.__main__ import main
from cutover.plans import audit, queries
from cutover.sources.tables import TableSet


def test_account_audit_writes_every_stage_and_reruns_cleanly(spark, data_dir, scratch):
    tables = TableSet(spark, os.path.join(data_dir, "sf0.001"))
    run = audit.run_account_audit(tables, f"{scratch}/run", database="audit_job_test")
    folders = [run.split, run.actual, run.expected] + [
        getattr(run.reports, p) for p in ("missing", "unexpected", "migrated", "counts", "report", "sample", "summary")
    ]
    first = {f: spark.read.parquet(f).count() for f in folders}
    assert all(os.path.isdir(f) for f in folders)
    assert spark.read.parquet(f"{run.split}/origin=data2").count() > 0
    audit.run_account_audit(tables, f"{scratch}/run", database="audit_job_test")
    assert {f: spark.read.parquet(f).count() for f in folders} == first
    counts = {r.area: r["count"] for r in spark.table("audit_job_test.core_account_completeness_counts").collect()}
    lazy = {r.area: r["count"] for r in queries.account_completeness_counts(spark, tables.folder).collect()}
    assert counts == lazy
    summary = audit.exception_counts(spark, run).collect()
    assert sum(r.exceptions for r in summary) == queries.reconcile_account(spark, tables.folder).count()


def test_command_line_transform_and_query(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    main(["transform", "--tables", folder, "--out", scratch, "--entity", "customer", "--files", "2"])
    main(["query", "--tables", folder, "--out", scratch, "--name", "code_map_conflicts"])
    assert spark.read.parquet(f"{scratch}/expected").count() == queries.transform_customer(spark, folder).count()
    assert spark.read.parquet(f"{scratch}/code_map_conflicts").count() == 1


def test_jobs_return_what_they_wrote_and_publish_reports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    split = queries.extract_account_split(spark, folder)
    folders = {os.path.basename(os.path.dirname(f)) for f in split.inputFiles()}
    assert folders == {"origin=data1", "origin=data2"}
    for job in (queries.transform_account, queries.migrated_customers, queries.account_exception_report):
        first, second = job(spark, folder), job(spark, folder)
        # A second run leaves alone what the first one returned.
        assert first.inputFiles() and not set(first.inputFiles()) & set(second.inputFiles())
        assert first.count() == second.count()
    for job, table in (
        (queries.account_completeness_counts, "core_account_completeness_counts"),
        (queries.customer_exception_sample, "core_customer_sample"),
        (queries.customer_exception_summary, "core_customer_grouped"),
    ):
        for _ in range(2):
            rows, published = job(spark, folder), spark.table(f"{queries.DATABASE}.{table}")
            assert rows.count() == published.count() > 0 and rows.exceptAll(published).count() == 0


def test_customer_splits_need_no_legacy_customers(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    for name in ("core_customer", "baseline_key", "upload_key"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    for job in (queries.extract_customer_split, queries.extract_customer_split_by_upload):
        assert job(spark, scratch).count() == spark.read.parquet(f"{scratch}/core_customer.parquet").count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_filters_and_projections_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = _plan(queries.account_scope_filter(spark, folder).select("cust_ac_no"))
    assert "PushedFilters: [IsNotNull(account_type), IsNotNull(record_stat), Not(EqualTo(account_type,Y))" in plan
    assert "ReadSchema: struct<cust_ac_no:string,account_type:string,record_stat:string,branch_code:string>" in plan


def test_key_counts_read_only_the_tables_that_change_row_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(audit.account_reconciliation(TableSet(spark, folder)).completeness_counts())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scanned = {t for t in ("code_map", "class_map", "account_class", "status_gl") if f"{t}.parquet" in plan}
    assert scanned == set()


def test_building_plans_runs_no_job(spark, data_dir):
    tables = TableSet(spark, os.path.join(data_dir, "sf0.001"))
    for name in ("legacy_customer", "legacy_account", "core_customer", "core_account", "customer_xwalk",
                 "baseline_key", "code_map", "class_map", "account_class", "status_gl"):
        getattr(tables, name)
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    customers = audit.expected_customers(tables)
    audit.account_reconciliation(tables).exceptions()
    audit.customer_reconciliation(tables).completeness_counts()
    assert len(tracker.getJobIdsForGroup(None)) == before
    assert customers.where(F.col("customer_no").isNull()).count() == 0


def test_conflicting_code_map_fails_before_anything_is_written(spark, data_dir, scratch):
    import pytest

    from cutover.operators.lookup import CodeMapConflict

    source = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/tables"
    for name in ("legacy_customer", "legacy_account", "core_customer", "core_account", "customer_xwalk",
                 "baseline_key", "upload_key", "class_map", "account_class", "status_gl"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    # A made-up second target for an existing currency code.
    conflict = spark.createDataFrame([("CCY", "566", "XXX")], "domain string, src_code string, dst_code string")
    spark.read.parquet(f"{source}/code_map.parquet").unionByName(conflict).write.parquet(f"{folder}/code_map.parquet")
    tables = TableSet(spark, folder)
    with pytest.raises(CodeMapConflict, match="CCY"):
        audit.run_account_audit(tables, f"{scratch}/run")
    assert not os.path.exists(f"{scratch}/run")
    # Also where the plan would not read the code map, as for a mere count.
    for job in (queries.transform_customer, queries.account_currency_remap, queries.account_completeness_counts):
        with pytest.raises(CodeMapConflict, match="CCY"):
            job(spark, folder).count()


def test_streams_over_a_log_without_account_rows(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/tables"
    for name in ("core_customer", "core_account"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    log = spark.read.parquet(f"{source}/upload_key.parquet")
    log.where(F.col("entity") == "CUSTOMER").coalesce(1).write.parquet(f"{scratch}/only_customers")
    only = [f for f in os.listdir(f"{scratch}/only_customers") if f.endswith(".parquet")][0]
    os.rename(f"{scratch}/only_customers/{only}", f"{folder}/upload_key.parquet")
    assert queries.uploaded_accounts_stream(spark, folder).count() == 0
    landing = queries.upload_batch_landing(spark, folder)
    assert {r.entity for r in landing.collect()} == {"CUSTOMER"}
    assert landing.columns == ["batch_id", "entity", "uploaded_keys", "landed_keys", "first_upload_at", "last_upload_at"]


def test_streams_read_a_log_of_part_files_like_one_file(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch}/tables"
    for name in ("core_customer", "core_account"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{source}/upload_key.parquet").repartition(5).write.parquet(f"{folder}/upload_key.parquet")
    for job in (queries.upload_batch_landing, queries.uploaded_accounts_stream):
        parts, single = job(spark, folder), job(spark, source)
        assert single.count() > 0
        assert parts.exceptAll(single).count() == 0 and single.exceptAll(parts).count() == 0
