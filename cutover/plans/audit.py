"""Audit pipelines: expected rows, reconciliations and the end-to-end audit jobs.

The lazy builders (``expected_*``, ``*_reconciliation``) give DataFrames for
interactive use. The ``run_*`` jobs write every stage to a run folder
(``extract``, ``transform``, ``test``) and read each stage back from storage,
so the reconciliation never recomputes the transform and a lost executor only
costs the stage it was running.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.operators import scope
from cutover.operators.fanout import extra_rows, require_none
from cutover.operators.lookup import CodeMaps
from cutover.operators.reconcile import NO_EXCEPTIONS, Reconciliation
from cutover.plans import account, customer, extract
from cutover.sources.sinks import ReportPaths, read_split_part, staged, write_dataset, write_reconciliation
from cutover.sources.tables import TableSet

# Columns never compared: the key is compared by completeness, and the change
# stamp is set by the target system itself.
NOT_COMPARED = ("checker_dt_stamp",)


def customer_code_maps(tables: TableSet) -> CodeMaps:
    return CodeMaps(tables.code_map, customer.CODE_DOMAINS)


def account_code_maps(tables: TableSet) -> CodeMaps:
    return CodeMaps(tables.code_map, account.CODE_DOMAINS)


def expected_customers(tables: TableSet, stage_folder: str | None = None) -> DataFrame:
    """The customer rules applied to the legacy customer master.

    With ``stage_folder`` the re-keyed rows are written there once before the
    duplicate counts read them (running a job while the plan is built).
    """
    stage = staged(stage_folder) if stage_folder else None
    return customer.expected_customers(
        tables.legacy_customer, tables.customer_xwalk, customer_code_maps(tables), stage
    )


def expected_accounts(tables: TableSet, rekey_owners: bool = True) -> DataFrame:
    """The account rules applied to the legacy account master, with or without their re-key of owners."""
    return account.expected_accounts(
        tables.legacy_account,
        tables.legacy_customer,
        tables.customer_xwalk,
        account_code_maps(tables),
        tables.class_map,
        tables.account_class,
        tables.status_gl,
        rekey_owners=rekey_owners,
    )


def customer_reconciliation(
    tables: TableSet, expected: DataFrame | None = None, actual: DataFrame | None = None, columns: list[str] | None = None
) -> Reconciliation:
    """Expected against migrated customers; ``columns`` are compared, by default all that both share."""
    e = expected if expected is not None else expected_customers(tables)
    a = actual if actual is not None else extract.migrated_customers_actual(tables)
    return Reconciliation(e, a, customer.KEY, columns, table_name="core_customer", exclude=NOT_COMPARED)


def account_reconciliation(
    tables: TableSet, expected: DataFrame | None = None, actual: DataFrame | None = None, columns: list[str] | None = None
) -> Reconciliation:
    """Expected against migrated accounts; ``columns`` are compared, by default all that both share."""
    e = expected if expected is not None else expected_accounts(tables)
    a = actual if actual is not None else extract.migrated_accounts_in_scope(tables)
    return Reconciliation(e, a, account.KEY, columns, table_name="core_account", exclude=NOT_COMPARED)


@dataclass
class AuditRun:
    """Locations of one audit run's stages."""

    root: str

    @property
    def split(self) -> str:
        return f"{self.root}/extract/split"

    @property
    def actual(self) -> str:
        return f"{self.root}/extract/in_scope"

    @property
    def expected(self) -> str:
        return f"{self.root}/transform/expected"

    @property
    def reports(self) -> ReportPaths:
        return ReportPaths(f"{self.root}/test")


def run_customer_audit(tables: TableSet, root: str, database: str | None = None) -> AuditRun:
    """Split, transform and reconcile customers, writing every stage under ``root``.

    A conflicting code map fails the job before anything is written.
    """
    run = AuditRun(root.rstrip("/"))
    spark = tables.spark
    customer_code_maps(tables).validate()
    extract.run_customer_extract(tables, run.split)
    write_dataset(expected_customers(tables, f"{run.root}/transform/rekeyed"), run.expected)
    rec = customer_reconciliation(
        tables, spark.read.parquet(run.expected), read_split_part(spark, run.split, "data2")
    )
    write_reconciliation(rec, run.reports.root, database)
    return run


def run_account_audit(
    tables: TableSet, root: str, database: str | None = None, rekey_owners: bool = True
) -> AuditRun:
    """Split, narrow, transform and reconcile accounts, writing every stage under ``root``.

    ``rekey_owners=False`` audits a rehearsal that left the owners' numbers alone. A conflicting code map fails the job before anything is written.
    """
    run = AuditRun(root.rstrip("/"))
    spark = tables.spark
    account_code_maps(tables).validate()
    extract.run_account_extract(tables, run.split, run.actual)
    write_dataset(expected_accounts(tables, rekey_owners), run.expected)
    rec = account_reconciliation(tables, spark.read.parquet(run.expected), spark.read.parquet(run.actual))
    write_reconciliation(rec, run.reports.root, database)
    return run


def exception_counts(spark: SparkSession, run: AuditRun) -> DataFrame:
    """Exception rows per compared column from a written run; clean columns have no row."""
    summary = spark.read.parquet(run.reports.summary)
    return summary.where(F.col("column_name") != NO_EXCEPTIONS).select(
        "column_name", F.col("count").cast("bigint").alias("exceptions")
    )


def customer_fan_out(tables: TableSet) -> DataFrame:
    """Repeated crosswalk sources that would multiply customers (see ``cutover.operators.fanout``)."""
    found = extra_rows(scope.customers_in_scope(tables.legacy_customer), customer.KEY, tables.customer_xwalk, "source_customer")
    return found.select(F.lit("CUSTOMER_REKEY").alias("lookup"), "*")


def account_fan_out(tables: TableSet) -> DataFrame:
    """Repeated customers and crosswalk sources that would multiply accounts, each lookup by itself."""
    accounts = scope.accounts_in_scope(tables.legacy_account)
    owner = extra_rows(accounts, account.OWNER, tables.legacy_customer, customer.KEY)
    new_owner = extra_rows(accounts, account.OWNER, tables.customer_xwalk, "source_customer")
    return owner.select(F.lit("ACCOUNT_OWNER").alias("lookup"), "*").unionByName(
        new_owner.select(F.lit("ACCOUNT_REKEY").alias("lookup"), "*")
    )


def run_customer_transform(tables: TableSet, out: str, files: int | None = None, keep_rows: bool = False) -> str:
    """Write the expected customers to ``out`` (the transform stage), overwriting.

    The re-keyed rows are staged beside it, in ``<out>_rekeyed``. With ``keep_rows`` the job
    fails, before it writes anything, if a lookup would multiply rows.
    """
    if keep_rows:
        require_none(customer_fan_out(tables))
    customer_code_maps(tables).validate()
    return write_dataset(expected_customers(tables, f"{out.rstrip('/')}_rekeyed"), out, files=files)


def run_account_transform(tables: TableSet, out: str, files: int | None = None, keep_rows: bool = False) -> str:
    """Write the expected accounts to ``out`` (the transform stage), overwriting; ``keep_rows`` as for customers."""
    if keep_rows:
        require_none(account_fan_out(tables))
    account_code_maps(tables).validate()
    return write_dataset(expected_accounts(tables), out, files=files)
