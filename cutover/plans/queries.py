"""Every job of the library as a function of ``(spark, folder)``.

``folder`` holds the migration's tables as ``<name>.parquet``. Each function
reads what it needs and returns a DataFrame. Checks and single rules are lazy.
The splits, transforms, reconciliation reports, audits and streaming jobs write
their outputs to a fresh folder under the session's work folder
(``spark.checkpoint.dir``) and return a DataFrame over what they wrote; reports
for reviewers also become catalog tables. Jobs with an argument ``out`` take the run's
folder from it: a second run there replaces the first, and a stopped stream goes on. Jobs that use code maps first check
them for conflicting codes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions import fills, text
from cutover.operators import controls, crosswalk, quality, scope
from cutover.operators.duplicates import disambiguate, duplicate_flag, id_key, null_duplicates, repeated_values
from cutover.operators.lookup import CodeMaps, rekey, remap
from cutover.operators.reconcile import common_columns as shared_columns
from cutover.operators.reconcile import without_marker
from cutover.operators.skew import hot_values
from cutover.plans import account, audit, customer, extract
from cutover.session import new_run_folder
from cutover.sources.sinks import (
    ensure_database,
    publish,
    staged,
    write_exceptions,
    written_split,
)
from cutover.sources.tables import ACCOUNT, CUSTOMER, TableSet
from cutover.streaming import uploads as upload_streams


def _tables(spark: SparkSession, folder: str) -> TableSet:
    return TableSet(spark, folder)


# The catalog database that takes the reports.
DATABASE = "migration_audit"


def _written(df: DataFrame, label: str) -> DataFrame:
    """The rows, written to a fresh run folder and read back."""
    return staged(new_run_folder(df.sparkSession, label))(df)


def _published(report: DataFrame, table: str) -> DataFrame:
    """A small report, written to a fresh run folder and from there to the catalog table ``table``."""
    written = _written(report, table)
    _database(report.sparkSession)
    publish(written, DATABASE, table)
    return written


def _database(spark: SparkSession, name: str = DATABASE) -> str:
    if not spark.catalog.databaseExists(name):
        ensure_database(spark, name, new_run_folder(spark, f"catalog-{name}"))
    return name


# ---- extract --------------------------------------------------------------


def extract_account_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Target accounts tagged by origin using the pre-cutover key list."""
    return written_split(extract.account_split(_tables(spark, folder)), out or new_run_folder(spark, "account-split"))


def extract_customer_split(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Target customers tagged by origin using the pre-cutover key list."""
    return written_split(extract.customer_split(_tables(spark, folder)), out or new_run_folder(spark, "customer-split"))


def extract_account_split_by_upload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Target accounts tagged by origin using the migration's upload log."""
    return written_split(extract.account_split_by_upload(_tables(spark, folder)), out or new_run_folder(spark, "account-split"))


def extract_customer_split_by_upload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Target customers tagged by origin using the migration's upload log."""
    return written_split(extract.customer_split_by_upload(_tables(spark, folder)), out or new_run_folder(spark, "customer-split"))


def extract_account_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Migrated target accounts narrowed to the product types the account rules cover."""
    return _written(extract.migrated_accounts_in_scope(_tables(spark, folder)), "accounts-in-scope")


def customer_split_by_two_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Target customers flagged by the pre-cutover list and by the crosswalk targets."""
    return extract.customer_split_by_two_lists(_tables(spark, folder))


# ---- transform: whole recipes ----------------------------------------------


def transform_customer(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Expected target customers: the customer rules applied in order."""
    return spark.read.parquet(
        audit.run_customer_transform(_tables(spark, folder), f"{out or new_run_folder(spark, 'customer-transform')}/expected")
    )


def transform_account(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Expected target accounts: the account rules applied in order."""
    return spark.read.parquet(
        audit.run_account_transform(_tables(spark, folder), out or new_run_folder(spark, "account-transform"))
    )


# ---- transform: single rules ------------------------------------------------


def customer_scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers the migration covers."""
    return scope.customers_in_scope(_tables(spark, folder).legacy_customer)


def account_scope_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts the migration covers."""
    return scope.accounts_in_scope(_tables(spark, folder).legacy_account)


def _with_customer_type(accounts: DataFrame, t: TableSet) -> DataFrame:
    """Accounts with their owner's customer type; owners of very many accounts are spread over tasks."""
    return account.with_customer_type(accounts, t.legacy_customer, hot_values(accounts, F.col(account.OWNER)))


def account_customer_type_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts with their owner's customer type."""
    t = _tables(spark, folder)
    return _with_customer_type(t.legacy_account, t)


def account_class_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched legacy accounts with the target account class."""
    t = _tables(spark, folder)
    return account.remap_class(_with_customer_type(t.legacy_account, t), t.class_map)


def account_type_from_class(spark: SparkSession, folder: str) -> DataFrame:
    """Class-remapped accounts with the product type of their new class."""
    t = _tables(spark, folder)
    return account.type_from_class(account_class_remap(spark, folder), t.account_class)


def account_gl_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Class-remapped accounts with mapped status and refreshed ledger lines."""
    t = _tables(spark, folder)
    maps = CodeMaps(t.code_map, ["STATUS"]).validate()
    df = remap(account_class_remap(spark, folder), "acc_status", maps.mapping("STATUS"))
    return account.refresh_ledger_lines(df, t.status_gl)


def customer_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers re-keyed through the crosswalk (one hop)."""
    t = _tables(spark, folder)
    return rekey(t.legacy_customer, customer.KEY, t.customer_xwalk)


def account_owner_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts with owners re-pointed through the crosswalk (one hop)."""
    t = _tables(spark, folder)
    hot = hot_values(t.legacy_account, F.col(account.OWNER))
    return rekey(t.legacy_account, account.OWNER, t.customer_xwalk, hot=hot, spread_by=[account.KEY])


def _remapped(spark: SparkSession, folder: str, table: str, columns, domain: str) -> DataFrame:
    t = _tables(spark, folder)
    maps = CodeMaps(t.code_map, [domain]).validate()
    return remap(t.read(table), columns, maps.mapping(domain))


def customer_branch_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers with both branch codes through the BRANCH map."""
    return _remapped(spark, folder, "legacy_customer", customer.BRANCH_COLUMNS, "BRANCH")


def customer_country_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers with country codes through the COUNTRY map and the fixed overrides."""
    t = _tables(spark, folder)
    return customer.remap_countries(t.legacy_customer, CodeMaps(t.code_map, ["COUNTRY"]).validate())


def account_location_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts with location and country through the COUNTRY map and the fixed overrides."""
    t = _tables(spark, folder)
    return account.remap_location(t.legacy_account, CodeMaps(t.code_map, ["COUNTRY"]).validate())


def customer_category_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers with the category through the CATEGORY map."""
    return _remapped(spark, folder, "legacy_customer", "customer_category", "CATEGORY")


def customer_limit_ccy_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers with the limit currency through the CCY map."""
    return _remapped(spark, folder, "legacy_customer", "limit_ccy", "CCY")


def account_currency_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts with both currencies through the CCY map."""
    return _remapped(spark, folder, "legacy_account", ["ccy", "limit_ccy"], "CCY")


def account_status_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts with the status through the STATUS map."""
    return _remapped(spark, folder, "legacy_account", "acc_status", "STATUS")


def short_name_disambiguation(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope customers with short names filled and repeated ones made distinct."""
    df = customer_scope_filter(spark, folder)
    return disambiguate(fills.backfill(df, "short_name", customer.KEY), "short_name", customer.KEY)


def duplicate_short_names(spark: SparkSession, folder: str) -> DataFrame:
    """Short names carried by more than one in-scope customer (NULL is one group)."""
    df = customer_scope_filter(spark, folder)
    return repeated_values(df, F.col("short_name"), "short_name")


def duplicate_unique_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenated identity documents carried by more than one in-scope customer."""
    df = customer_scope_filter(spark, folder)
    key = id_key(F.col("unique_id_name"), F.col("unique_id_value"))
    return repeated_values(df.where(key.isNotNull()), key, "id_key")


def unique_id_nulling(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope customers with repeated identity documents blanked."""
    df = customer_scope_filter(spark, folder)
    return null_duplicates(
        df, ["unique_id_name", "unique_id_value"], id_key(F.col("unique_id_name"), F.col("unique_id_value"))
    )


def unique_id_duplicate_flag(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope customers flagged YES when their identity document (joined by '_') repeats."""
    df = customer_scope_filter(spark, folder)
    key = id_key(F.col("unique_id_name"), F.col("unique_id_value"), "_")
    return duplicate_flag(df, key, "duplicate_id_flag")


def customer_reference_repoint(spark: SparkSession, folder: str) -> DataFrame:
    """Re-keyed customers with set self-references pointing at the new number."""
    return fills.repoint(customer_rekey(spark, folder), customer.SELF_REFERENCES, customer.KEY)


def customer_address_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers with address lines two and three merged into line two."""
    return text.merge_lines(_tables(spark, folder).legacy_customer, "address_line2", "address_line3")


def account_address_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts with rejected characters stripped from the address lines."""
    return text.strip_chars(_tables(spark, folder).legacy_account, account.ADDRESS_COLUMNS)


def customer_field_blanking(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers with the non-inherited fields blanked."""
    return fills.blank(_tables(spark, folder).legacy_customer, customer.BLANKED)


def customer_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers with NULL fields set to the target's defaults."""
    return fills.with_defaults(_tables(spark, folder).legacy_customer, customer.CUSTOMER_DEFAULTS)


def account_clearing_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts whose missing clearing number takes the account number."""
    return fills.backfill(_tables(spark, folder).legacy_account, "clearing_ac_no", account.KEY)


def account_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts with NULL fields set to the target's account defaults."""
    return fills.with_defaults(_tables(spark, folder).legacy_account, account.ACCOUNT_DEFAULTS)


def _expected_accounts(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    audit.account_code_maps(tables).validate()
    return audit.expected_accounts(tables)


def account_constant_fill(spark: SparkSession, folder: str, fields: list[str] | None = None) -> DataFrame:
    """Expected accounts with ``fields`` (text columns, by default the ATM ones) set to '0' on every row."""
    return fills.set_constant(_expected_accounts(spark, folder), fields or account.CONSTANT_ZERO_FIELDS, "0")


def external_reference_tag(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope customers with the tagged old number as external reference."""
    return customer.external_reference(customer_scope_filter(spark, folder))


def common_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns the legacy and target customer tables share, with their legacy position."""
    t = _tables(spark, folder)
    expected = t.legacy_customer
    shared = set(shared_columns(expected, t.core_customer))
    rows = [(c, i + 1) for i, c in enumerate(expected.columns) if c in shared]
    return spark.createDataFrame(rows, "column_name string, position int")


# ---- reconciliation ---------------------------------------------------------


def _account_rec(spark: SparkSession, folder: str, stage: bool = False):
    """Expected against actual accounts; ``stage`` writes the expected ones first, for reports that read them twice."""
    tables = _tables(spark, folder)
    if stage:
        return audit.account_reconciliation(tables, transform_account(spark, folder))
    audit.account_code_maps(tables).validate()
    return audit.account_reconciliation(tables)


def _customer_rec(spark: SparkSession, folder: str, stage: bool = False):
    """Expected against actual customers (see ``_account_rec``)."""
    tables = _tables(spark, folder)
    if stage:
        return audit.customer_reconciliation(tables, transform_customer(spark, folder))
    audit.customer_code_maps(tables).validate()
    return audit.customer_reconciliation(tables)


def reconcile_account(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Account column exceptions: expected values no migrated row carries."""
    run = audit.run_account_audit(_tables(spark, folder), out or new_run_folder(spark, "account-audit"), _database(spark))
    return without_marker(spark.read.parquet(run.reports.report), account.KEY)


def reconcile_customer(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Customer column exceptions: expected values no migrated row carries."""
    run = audit.run_customer_audit(_tables(spark, folder), out or new_run_folder(spark, "customer-audit"), _database(spark))
    return without_marker(spark.read.parquet(run.reports.report), customer.KEY)


def missing_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct account numbers the rules expect but the migration did not create (NULL is one value)."""
    return _account_rec(spark, folder).missing_keys()


def unexpected_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct account numbers the migration created that the rules do not expect (NULL is one value)."""
    return _account_rec(spark, folder).unexpected_keys()


def migrated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Expected account rows whose account number the migration created; repeats kept."""
    return _account_rec(spark, folder).migrated_rows()


def account_completeness_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Migrated, missing, unexpected, actual and expected accounts in one five-row report."""
    return _published(_account_rec(spark, folder).completeness_counts(), "core_account_completeness_counts")


def account_exception_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Account column exceptions, or one NO EXCEPTIONS row when every compared column matched."""
    return write_exceptions(_account_rec(spark, folder, stage=True), out or new_run_folder(spark, "account-exceptions"))


def account_exception_sample(spark: SparkSession, folder: str) -> DataFrame:
    """At most 100 account exceptions per column, first by account number, expected and actual text."""
    return _published(_account_rec(spark, folder, stage=True).exception_sample(), "core_account_sample")


def account_exception_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Account exception report rows per column; a clean run gives ('NO EXCEPTIONS', 1)."""
    return _published(_account_rec(spark, folder, stage=True).exception_summary(), "core_account_grouped")


def missing_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer numbers the rules expect but the migration did not create (NULL is one value)."""
    return _customer_rec(spark, folder).missing_keys()


def unexpected_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customer numbers the migration created that the rules do not expect (NULL is one value)."""
    return _customer_rec(spark, folder).unexpected_keys()


def migrated_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Expected customer rows whose target number the migration created; repeats kept."""
    return _written(_customer_rec(spark, folder).migrated_rows(), "migrated-customers")


def customer_completeness_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Migrated, missing, unexpected, actual and expected customers in one five-row report."""
    return _published(_customer_rec(spark, folder).completeness_counts(), "core_customer_completeness_counts")


def customer_exception_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Customer column exceptions, or one NO EXCEPTIONS row when every compared column matched."""
    return write_exceptions(_customer_rec(spark, folder, stage=True), out or new_run_folder(spark, "customer-exceptions"))


def customer_exception_sample(spark: SparkSession, folder: str) -> DataFrame:
    """At most 100 customer exceptions per column, first by customer number, expected and actual text."""
    return _published(_customer_rec(spark, folder, stage=True).exception_sample(), "core_customer_sample")


def customer_exception_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customer exception report rows per column; a clean run gives ('NO EXCEPTIONS', 1)."""
    return _published(_customer_rec(spark, folder, stage=True).exception_summary(), "core_customer_grouped")


def approx_completeness_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The five account completeness counts as doubles.

    The counts come from one aggregation over the key columns alone, which is
    already the cheap path: a sketch cannot bound the error of a set
    difference that is small against the sets, so the counts are exact.
    """
    counts = _account_rec(spark, folder).completeness_counts()
    return counts.select("table_name", "area", F.col("count").cast("double").alias("count"))


def migration_audit_customer(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """End-to-end customer audit: writes every stage, returns exceptions per column."""
    run = audit.run_customer_audit(_tables(spark, folder), out or new_run_folder(spark, "customer-audit"), _database(spark))
    return audit.exception_counts(spark, run)


def migration_audit_account(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """End-to-end account audit: writes every stage, returns exceptions per column."""
    run = audit.run_account_audit(_tables(spark, folder), out or new_run_folder(spark, "account-audit"), _database(spark))
    return audit.exception_counts(spark, run)


def exception_share_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and column: migrated accounts with an exception, and their share."""
    rec = _account_rec(spark, folder, stage=True)
    return controls.exception_share(rec.exceptions(), rec.expected, rec.actual, account.KEY, "branch_code")


def account_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency: expected and migrated account counts and balance totals."""
    rec = _account_rec(spark, folder)
    return controls.control_totals(rec.expected, rec.actual, "ccy", "acy_curr_balance")


def report_catalog_publish(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Publish the account reconciliation reports as catalog tables; rows per table.

    Runs the account audit under a fresh run folder (extract, transform and
    reports are written once and read back from storage) and publishes its
    reports into ``database``.
    """
    audit.run_account_audit(_tables(spark, folder), new_run_folder(spark, "account-audit"), _database(spark, database))
    counted = None
    for suffix in ("in_scope_not_migrated", "migrated_not_in_scope", "completeness_counts", "sample", "grouped"):
        name = f"core_account_{suffix}"
        part = spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(name).alias("table_name"), "rows")
        counted = part if counted is None else counted.unionByName(part)
    return counted


# ---- data quality -------------------------------------------------------------


def code_map_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Code map entries sending one source code to different targets."""
    return quality.conflicting_targets(_tables(spark, folder).code_map, ["domain", "src_code"], "dst_code")


def crosswalk_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers mapped to more than one target number."""
    return crosswalk.crosswalk_conflicts(_tables(spark, folder).customer_xwalk)


def crosswalk_chain_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each legacy customer's final target number, following crosswalk chains."""
    return crosswalk.resolve_chains(_tables(spark, folder).customer_xwalk)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key values on several rows of the four master tables, and how many variants they have."""
    t = _tables(spark, folder)
    parts = [
        quality.repeated_keys(t.legacy_customer, "customer_no", "legacy_customer"),
        quality.repeated_keys(t.legacy_account, "cust_ac_no", "legacy_account"),
        quality.repeated_keys(t.core_customer, "customer_no", "core_customer"),
        quality.repeated_keys(t.core_account, "cust_ac_no", "core_account"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Columns checked against their code-map domain before the transform runs.
UNMAPPED_CHECKS = [
    ("legacy_customer", "local_branch", "BRANCH"),
    ("legacy_customer", "liab_br", "BRANCH"),
    ("legacy_account", "branch_code", "BRANCH"),
    ("legacy_customer", "country", "COUNTRY"),
    ("legacy_customer", "nationality", "COUNTRY"),
    ("legacy_customer", "exposure_country", "COUNTRY"),
    ("legacy_account", "location", "COUNTRY"),
    ("legacy_account", "country_code", "COUNTRY"),
    ("legacy_customer", "customer_category", "CATEGORY"),
    ("legacy_customer", "limit_ccy", "CCY"),
    ("legacy_account", "ccy", "CCY"),
    ("legacy_account", "limit_ccy", "CCY"),
    ("legacy_account", "acc_status", "STATUS"),
]


def unmapped_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy codes with no entry in their code-map domain, with row counts."""
    t = _tables(spark, folder)
    return quality.unmapped_codes(
        {"legacy_customer": t.legacy_customer, "legacy_account": t.legacy_account}, UNMAPPED_CHECKS, t.code_map
    )


def account_class_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """In-scope (class, customer type) pairs with no class map entry."""
    t = _tables(spark, folder)
    enriched = _with_customer_type(scope.accounts_in_scope(t.legacy_account), t)
    return quality.pairs_without_entry(
        enriched, ["account_class", "customer_type"], t.class_map, ["src_class", "customer_type"]
    )


def gl_mapping_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Expected accounts whose (class, status) has no ledger line entry."""
    expected = _expected_accounts(spark, folder)
    return (
        expected.where(F.col("dr_gl").isNull())
        .groupBy("account_class", "acc_status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy accounts whose owner is not in the legacy customer master."""
    t = _tables(spark, folder)
    orphans = quality.rows_not_in(t.legacy_account, "cust_no", t.legacy_customer, "customer_no")
    return orphans.select("cust_ac_no", "cust_no", "record_stat")


def migrated_account_owner_check(spark: SparkSession, folder: str) -> DataFrame:
    """Expected accounts whose re-keyed owner is not a target customer."""
    t = _tables(spark, folder)
    missing = quality.rows_not_in(_expected_accounts(spark, folder), "cust_no", t.core_customer, "customer_no")
    return missing.select("cust_ac_no", "cust_no")


def customer_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Expected customers whose target number existed before the cutover."""
    t = _tables(spark, folder)
    audit.customer_code_maps(t).validate()
    hits = quality.rows_in(audit.expected_customers(t), "customer_no", t.baseline_keys(CUSTOMER), "key_value")
    return hits.select("customer_no", "ext_ref_no")


def _upload_by_key(t: TableSet) -> DataFrame:
    return (
        t.upload_key.where(F.col("key_value").isNotNull())
        .groupBy("entity", "key_value")
        .agg(
            F.countDistinct("batch_id").alias("batches"),
            F.min("uploaded_at").alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
        )
    )


def upload_vs_baseline_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded keys that already existed in the target before the cutover."""
    t = _tables(spark, folder)
    baseline = t.baseline_key.where(F.col("key_value").isNotNull()).select(
        F.col("entity").alias("__e"), F.col("key_value").alias("__k")
    )
    by_key = _upload_by_key(t)
    cond = (F.col("entity") == F.col("__e")) & (F.col("key_value") == F.col("__k"))
    return by_key.join(baseline, cond, "left_semi").select("entity", "key_value", "batches", "first_uploaded_at")


def uploaded_not_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded keys that never reached the target tables."""
    t = _tables(spark, folder)
    landed = upload_streams.target_keys(t.core_customer, t.core_account).select(
        F.col("entity").alias("__e"), F.col("key_value").alias("__k")
    )
    cond = (F.col("entity") == F.col("__e")) & (F.col("key_value") == F.col("__k"))
    return _upload_by_key(t).join(landed, cond, "left_anti").select(
        "entity", "key_value", "batches", "last_uploaded_at"
    )


# ---- streaming ----------------------------------------------------------------

# A pattern, as a stream takes no path of a single file; it fits a folder of part files just as well.
UPLOAD_LOG = "{upload_key.parquet}"


def upload_batch_landing(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the upload log to completion; per-batch uploaded and landed key counts."""
    t = _tables(spark, folder)
    run = out or new_run_folder(spark, "batch-landing")
    stream = upload_streams.read_uploads(spark, f"{t.folder}/{UPLOAD_LOG}")
    # The static key set is joined in every micro-batch; keep it rather than
    # rescanning both target tables per trigger.
    landed = upload_streams.target_keys(t.core_customer, t.core_account).persist(StorageLevel.MEMORY_AND_DISK)
    # An empty result first, so a log with no rows still yields a (empty) table.
    empty = upload_streams.batch_landing(spark.createDataFrame([], upload_streams.UPLOAD_SCHEMA), landed)
    empty.write.mode("append").parquet(f"{run}/latest")
    try:
        query = upload_streams.run_batch_landing(stream, landed, f"{run}/latest", f"{run}/checkpoint")
        query.awaitTermination()
    finally:
        landed.unpersist()
    return spark.read.parquet(f"{run}/latest")


def uploaded_accounts_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the upload log to completion; target accounts the migration added, once each."""
    t = _tables(spark, folder)
    run = out or new_run_folder(spark, "uploaded-accounts")
    stream = upload_streams.read_uploads(spark, f"{t.folder}/{UPLOAD_LOG}")
    # An empty result first, so a log with no account rows still yields a table;
    # once the sink commits a batch, its log decides which files are read.
    t.core_account.limit(0).write.mode("append").parquet(f"{run}/accounts")
    query = upload_streams.run_uploaded_accounts(stream, t.core_account, f"{run}/accounts", f"{run}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{run}/accounts")


# ---- added reports ----------------------------------------------------------------


def customer_exception_share_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Per target branch and compared column: migrated customers with an exception, and their share."""
    rec = _customer_rec(spark, folder, stage=True)
    return controls.exception_share(
        rec.exceptions(), rec.expected, rec.actual, customer.KEY, "local_branch", unit="customers"
    )


# Number of owners listed per table in the concentration report.
TOP_OWNERS = 10


def owner_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The owners holding the most accounts in the legacy and target account tables.

    A migration team checks these before running owner joins: a single owner
    holding a large share of accounts is the hot key that skews them.
    """
    t = _tables(spark, folder)
    return controls.top_owners(
        {"legacy_account": t.legacy_account, "core_account": t.core_account}, "cust_no", TOP_OWNERS
    )


def account_exception_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Per compared account column and (expected, actual) pair: accounts carrying it and report rows."""
    return controls.exception_patterns(_account_rec(spark, folder, stage=True).exceptions(), account.KEY)


def customer_exception_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Per compared customer column and (expected, actual) pair: customers carrying it and report rows."""
    return controls.exception_patterns(_customer_rec(spark, folder, stage=True).exceptions(), customer.KEY)
