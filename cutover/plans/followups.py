"""Jobs that turn an audit's reports into decisions: what to repair, rerun, review or sign off.

Like the jobs of ``cutover.plans.queries``, each is a function of ``(spark, folder)``
that returns a DataFrame. Each takes the run's folder as ``out`` and replaces what an
earlier run left there; without it, it takes a fresh one in the shared work folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.columns import quoted
from cutover.functions.text import SOURCE_SUFFIX
from cutover.operators import scope
from cutover.operators.components import connected
from cutover.operators.controls import compare_exceptions, control_totals
from cutover.operators.disposition import by_source, first_outcome, key_flags
from cutover.operators.duplicates import flag_repeated
from cutover.operators.lookup import CodeMaps, remap, remap_values
from cutover.operators.quality import rows_in, rows_not_in
from cutover.operators.reconcile import Reconciliation, without_marker
from cutover.operators.split import MIGRATED, mark_membership, origin_rows
from cutover.plans import account, audit, customer, extract
from cutover.plans.queries import UNMAPPED_CHECKS, UPLOAD_LOG
from cutover.session import new_run_folder
from cutover.sources.sinks import ensure_database, publish, read_split_part, staged, write_exceptions, write_split
from cutover.sources.tables import ACCOUNT, CUSTOMER, TableSet
from cutover.streaming import uploads as upload_streams


def _exceptions(run: audit.AuditRun, spark: SparkSession, key: str) -> DataFrame:
    return without_marker(spark.read.parquet(run.reports.report), key)


# ---- every source record accounted for ------------------------------------------

# From the outcome that most needs attention to none at all.
DISPOSITIONS = ["WITH_EXCEPTIONS", "CLEAN", "PRE_EXISTING", "UNCOMPARED", "NOT_MIGRATED"]


def source_record_disposition(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What became of every legacy customer and account: one outcome per number, with its number of legacy rows.

    ``OUT_OF_SCOPE``: the rules expect nothing of it. ``WITH_EXCEPTIONS`` and ``CLEAN``: migrated, with and
    without a column that differs. ``PRE_EXISTING``: its target number was there before the cutover.
    ``UNCOMPARED``: in the target, but not among the rows that the audit compares. ``NOT_MIGRATED``: not there.
    """
    tables = TableSet(spark, folder)
    out = out or new_run_folder(spark, "disposition")
    customers = audit.run_customer_audit(tables, f"{out}/customer")
    accounts = audit.run_account_audit(tables, f"{out}/account")

    def outcomes(run: audit.AuditRun, actual: DataFrame, core: DataFrame, entity: str, key: str) -> DataFrame:
        flags = key_flags(
            {
                "reported": (_exceptions(run, spark, key), key),
                "actual": (actual, key),
                "core": (core, key),
                "baseline": (tables.baseline_keys(entity), "key_value"),
            }
        )
        conditions = zip(DISPOSITIONS, map(F.expr, ["reported", "actual", "core AND baseline", "core"]))
        return flags.select("key_value", first_outcome(dict(conditions), DISPOSITIONS[-1]).alias("outcome"))

    def disposed(entity: str, legacy: DataFrame, key: str, targets: DataFrame, found: DataFrame) -> DataFrame:
        rows = by_source(
            legacy.select(quoted(key).alias("source_key")), targets, found, DISPOSITIONS, DISPOSITIONS[-1], "OUT_OF_SCOPE"
        )
        return rows.select(F.lit(entity).alias("entity"), "*")

    expected_customers = spark.read.parquet(customers.expected)
    # The external reference is the legacy number with a suffix, so it carries the source key through the rules.
    source = F.substring("ext_ref_no", F.lit(1), F.char_length("ext_ref_no") - len(SOURCE_SUFFIX)).alias("source_key")
    customer_targets = expected_customers.select(source, F.col(customer.KEY).alias("key_value"))
    expected_accounts = spark.read.parquet(accounts.expected)
    account_targets = expected_accounts.select(F.col(account.KEY).alias("source_key"), F.col(account.KEY).alias("key_value"))
    return disposed(
        CUSTOMER,
        tables.legacy_customer,
        customer.KEY,
        customer_targets,
        outcomes(customers, read_split_part(spark, customers.split, MIGRATED), tables.core_customer, CUSTOMER, customer.KEY),
    ).unionByName(
        disposed(
            ACCOUNT,
            tables.legacy_account,
            account.KEY,
            account_targets,
            outcomes(accounts, spark.read.parquet(accounts.actual), tables.core_account, ACCOUNT, account.KEY),
        )
    )


# ---- loads that correct the target -----------------------------------------------


def repair_rows(expected: DataFrame, core: DataFrame, rec: DataFrame, exceptions: DataFrame, key: str) -> DataFrame:
    """The distinct expected rows with ``action`` and ``reason``: how to repair the target, or why not.

    ``INSERT``: ``core`` lacks the key. ``UPDATE``: the compared rows ``rec`` have it, and ``exceptions`` report it.
    Rows that can't be loaded have a reason instead: ``NO_KEY``, ``SEVERAL_ROWS`` where different rows
    share the key, ``NOT_COMPARED`` where only ``core`` has it. Rows that are right have neither.
    """
    rows = expected.distinct()
    marked = flag_repeated(rows, {"__several": quoted(key)})
    for flag, (table, column) in {"__core": (core, key), "__actual": (rec, key), "__wrong": (exceptions, key)}.items():
        marked = mark_membership(marked, key, table.select(quoted(column)), flag)
    reason = (
        F.when(quoted(key).isNull(), "NO_KEY")
        .when(F.col("__several"), "SEVERAL_ROWS")
        .when(F.col("__core") & ~F.col("__actual"), "NOT_COMPARED")
    )
    action = F.when(~F.col("__core"), "INSERT").when(F.col("__actual") & F.col("__wrong"), "UPDATE")
    columns = [quoted(c) for c in expected.columns]
    return marked.select(reason.alias("reason"), F.when(reason.isNull(), action).alias("action"), *columns)


def apply_repairs(core: DataFrame, load: DataFrame, key: str) -> DataFrame:
    """``core`` once the load is applied: all rows of a loaded key are replaced by the load's row."""
    kept = core.join(load.select(quoted(key)), key, "left_anti").select(*[quoted(c) for c in core.columns])
    return kept.unionByName(load.drop("action"))


def account_repair_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The full expected row of every account that the migration missed or got wrong, to be inserted or updated.

    The load is ``<out>/load``; expected rows that can't be loaded are in ``<out>/quarantine`` with their reason.
    """
    tables = TableSet(spark, folder)
    out = out or new_run_folder(spark, "account-repair")
    run = audit.run_account_audit(tables, f"{out}/audit")
    rows = staged(f"{out}/classified")(
        repair_rows(
            spark.read.parquet(run.expected), tables.core_account, spark.read.parquet(run.actual), _exceptions(run, spark, account.KEY), account.KEY
        )
    )
    staged(f"{out}/quarantine")(rows.where("reason IS NOT NULL").drop("action"))
    return staged(f"{out}/load")(rows.where("action IS NOT NULL").drop("reason"))


# ---- runs compared -----------------------------------------------------------------


def compare_account_runs(spark: SparkSession, earlier: str, current: str) -> DataFrame:
    """Which account exceptions of an earlier audit were fixed, remain or changed in the current one, and which are new.

    Both arguments are folders that ``cutover.plans.audit.run_account_audit`` wrote.
    """
    reports = [_exceptions(audit.AuditRun(folder.rstrip("/")), spark, account.KEY) for folder in (earlier, current)]
    return compare_exceptions(*reports, account.KEY)


# ---- upload batches ------------------------------------------------------------------


def upload_batch_audit(
    spark: SparkSession, folder: str, out: str | None = None, columns: Mapping[str, list[str]] | None = None
) -> DataFrame:
    """Per upload batch and entity: uploaded keys that never landed, weren't expected, landed wrong or landed right.

    ``columns`` lists the compared columns by entity (``CUSTOMER``, ``ACCOUNT``), by default all. The splits by
    upload log and the exceptions found are written to ``<out>/<entity>``. A key counts in every batch that has it.
    """
    tables = TableSet(spark, folder)
    out = out or new_run_folder(spark, "batch-audit")
    wanted = columns or {}

    def outcomes(entity: str, split: DataFrame, expected: DataFrame, core: DataFrame, key: str) -> DataFrame:
        root = f"{out}/{entity.lower()}"
        landed = read_split_part(spark, write_split(split, f"{root}/split"), MIGRATED)
        rec = Reconciliation(expected, landed, key, wanted.get(entity), f"core_{entity.lower()}", audit.NOT_COMPARED)
        found = without_marker(write_exceptions(rec, f"{root}/exceptions"), key)
        flags = key_flags({"core": (core, key), "expected": (expected, key), "faulty": (found, key)})
        return flags.select(F.lit(entity).alias("entity"), "*")

    customers = spark.read.parquet(audit.run_customer_transform(tables, f"{out}/customer/expected"))
    accounts = spark.read.parquet(audit.run_account_transform(tables, f"{out}/account/expected"))
    flags = outcomes(CUSTOMER, extract.customer_split_by_upload(tables), customers, tables.core_customer, customer.KEY).unionByName(
        outcomes(ACCOUNT, extract.account_split_by_upload(tables), accounts, tables.core_account, account.KEY)
    )
    uploaded = tables.upload_key.select("batch_id", "entity", "key_value").distinct()
    outcome = first_outcome(
        {"not_landed_keys": F.expr("core IS NOT TRUE"), "unexpected_keys": F.expr("NOT expected"), "faulty_keys": F.col("faulty")}, "clean_keys"
    )
    # There is a flag row for every key of the target, far more than Spark estimates, so they may not be broadcast.
    credited = uploaded.join(flags.hint("merge"), ["entity", "key_value"], "left").withColumn("outcome", outcome)
    names = ["not_landed_keys", "unexpected_keys", "faulty_keys", "clean_keys"]
    return staged(f"{out}/batches")(
        credited.groupBy("batch_id", "entity").agg(
            F.count(F.lit(1)).alias("uploaded_keys"), *[F.count_if(F.col("outcome") == n).alias(n) for n in names]
        )
    )


# ---- keys that nothing explains -------------------------------------------------------


def unexplained_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Target keys ``LOST`` since the cutover, and ``UNEXPLAINED`` ones that were neither there before nor uploaded."""
    tables = TableSet(spark, folder)

    def changes(entity: str, core: DataFrame, key: str) -> DataFrame:
        keys = (tables.baseline_keys(entity), "key_value"), (tables.upload_keys(entity), "key_value"), (core, key)
        flags = key_flags(dict(zip(["before", "uploaded", "now"], keys)))
        change = F.expr("CASE WHEN before AND NOT now THEN 'LOST' WHEN now AND NOT before AND NOT uploaded THEN 'UNEXPLAINED' END")
        return flags.select(F.lit(entity).alias("entity"), "key_value", change.alias("change")).where("change IS NOT NULL")

    return changes(CUSTOMER, tables.core_customer, customer.KEY).unionByName(changes(ACCOUNT, tables.core_account, account.KEY))


def misnumbered_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers that the migration created under another number than expected, with the accounts that each number holds.

    They explain pairs of missing and unexpected customers. Customers absent from one side give no row.
    """
    tables = TableSet(spark, folder)
    audit.customer_code_maps(tables).validate()
    pair = ["ext_ref_no", customer.KEY]
    tagged = audit.expected_customers(tables).select(*pair, F.lit(True).alias("wanted")).unionByName(
        extract.migrated_customers_actual(tables).select(*pair, F.lit(False).alias("wanted"))
    )
    sides = tagged.where("ext_ref_no IS NOT NULL").groupBy(*pair).agg(F.bool_or("wanted").alias("expected"), F.bool_or(~F.col("wanted")).alias("actual"))
    both = sides.groupBy("ext_ref_no").agg(F.bool_or("expected").alias("e"), F.bool_or("actual").alias("a")).where("e AND a")
    differing = sides.where("expected != actual").join(both.select("ext_ref_no"), "ext_ref_no", "left_semi")
    owned = tables.core_account.select(F.col("cust_no").alias(customer.KEY), "cust_ac_no").distinct()
    accounts = owned.groupBy(customer.KEY).agg(F.count("cust_ac_no").alias("accounts"))
    return differing.join(accounts, customer.KEY, "left").select(
        *pair, F.when(F.col("expected"), "EXPECTED").otherwise("ACTUAL").alias("side"), F.coalesce("accounts", F.lit(0).cast("long")).alias("accounts")
    )


# ---- balances ---------------------------------------------------------------------------


def ledger_balance_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and balances that move from each legacy ledger line to each target line, per target currency.

    A negative balance stands on an account's debit line, any other on its credit line.
    """
    tables = TableSet(spark, folder)
    legacy = scope.accounts_in_scope(tables.legacy_account).where("acy_curr_balance IS NOT NULL AND cust_ac_no IS NOT NULL").distinct()
    migrated = origin_rows(extract.account_split(tables), MIGRATED)
    target = migrated.select("cust_ac_no", "ccy", F.col("dr_gl").alias("new_dr"), F.col("cr_gl").alias("new_cr")).distinct()
    line = lambda debit, credit: F.when(F.col("acy_curr_balance") < 0, F.col(debit)).otherwise(F.col(credit))
    moved = legacy.select("cust_ac_no", "acy_curr_balance", "dr_gl", "cr_gl").join(target, "cust_ac_no")
    lines = moved.select("cust_ac_no", "ccy", line("dr_gl", "cr_gl").alias("source_line"), line("new_dr", "new_cr").alias("target_line"), "acy_curr_balance")
    entry = ["ccy", "source_line", "target_line"]
    per_account = lines.groupBy(*entry, "cust_ac_no").agg(F.sum("acy_curr_balance").alias("balance"))
    return per_account.groupBy(*entry).agg(F.count(F.lit(1)).alias("accounts"), F.sum("balance").cast("decimal(30,2)").alias("balance"))


# ---- changes after a first extraction -------------------------------------------------------

# The extraction that the follow-up load builds on.
EXTRACTED_AT = "2026-06-24 00:00:00"


def account_delta_load(spark: SparkSession, folder: str, since: str = EXTRACTED_AT, out: str | None = None) -> DataFrame:
    """The accounts to load again, or withdraw, as they, their owner or the owner's number changed at ``since`` or later.

    ``LOAD``: the one expected row. ``WITHDRAW``: nothing is expected any more of an account that was migrated; only its
    number is set. Numbers with several different expected rows are in ``<out>/quarantine``, the load in ``<out>/load``.
    """
    tables = TableSet(spark, folder)
    out = out or new_run_folder(spark, "account-delta")
    expected = spark.read.parquet(audit.run_account_transform(tables, f"{out}/expected"))
    time = F.lit(since).cast("timestamp_ntz")
    accounts = tables.legacy_account.where("cust_ac_no IS NOT NULL")
    owners = tables.legacy_customer.where(F.col("checker_dt_stamp") >= time).select("customer_no").union(
        tables.customer_xwalk.where(F.col("mapped_at") >= time).select("source_customer")
    )
    touched = (
        accounts.where(F.col("checker_dt_stamp") >= time)
        .select("cust_ac_no")
        .union(rows_in(accounts, account.OWNER, owners, "customer_no").select("cust_ac_no"))
        .distinct()
    )
    rows = staged(f"{out}/touched")(
        flag_repeated(expected.join(touched, "cust_ac_no", "left_semi").distinct(), {"__several": F.col("cust_ac_no")})
    )
    staged(f"{out}/quarantine")(rows.where("__several").drop("__several"))
    columns = expected.columns
    load = rows.where("NOT __several").select(F.lit("LOAD").alias("action"), *columns)
    left = touched.join(rows.select("cust_ac_no"), "cust_ac_no", "left_anti")
    migrated = origin_rows(extract.account_split(tables), MIGRATED).select("cust_ac_no")
    gone = left.join(migrated, "cust_ac_no", "left_semi").select(
        F.lit("WITHDRAW").alias("action"),
        *[F.col(c) if c == "cust_ac_no" else F.lit(None).cast(expected.schema[c].dataType).alias(c) for c in columns],
    )
    return staged(f"{out}/load")(load.unionByName(gone))


# ---- sign-off ---------------------------------------------------------------------------------


class SignoffRefused(RuntimeError):
    """A control of the sign-off found more than is allowed."""


def cutover_signoff(
    spark: SparkSession,
    folder: str,
    allowed: Mapping[tuple[str, str], int] | None = None,
    database: str = "migration_audit",
    must_pass: bool = False,
    out: str | None = None,
) -> DataFrame:
    """All controls of a run in one table: what each found, what is allowed, and whether it passed.

    ``allowed`` gives the findings allowed by entity and control, 0 for others. The rows are appended, with the time
    of the run, to the table ``cutover_signoff_history`` of ``database``. With ``must_pass`` the job then fails
    with ``SignoffRefused`` if a control isn't passed.
    """
    tables = TableSet(spark, folder)
    out = out or new_run_folder(spark, "signoff")
    limits = dict(allowed or {})
    customers = audit.run_customer_audit(tables, f"{out}/customer")
    accounts = audit.run_account_audit(tables, f"{out}/account")
    found: dict[tuple[str, str], DataFrame] = {}
    for entity, run, key in ((CUSTOMER, customers, customer.KEY), (ACCOUNT, accounts, account.KEY)):
        found[entity, "MISSING"] = spark.read.parquet(run.reports.missing)
        found[entity, "UNEXPECTED"] = spark.read.parquet(run.reports.unexpected)
        found[entity, "EXCEPTIONS"] = _exceptions(run, spark, key).select(key).distinct()
        for change in ("LOST", "UNEXPLAINED"):
            found[entity, change] = unexplained_key_changes(spark, folder).where((F.col("entity") == entity) & (F.col("change") == change))
    expected, actual = spark.read.parquet(accounts.expected), spark.read.parquet(accounts.actual)
    found[ACCOUNT, "NO_OWNER"] = rows_not_in(expected, account.OWNER, tables.core_customer, customer.KEY)
    found[ACCOUNT, "BALANCE_GAP"] = control_totals(expected, actual, "ccy", "acy_curr_balance").where("balance_gap != 0")
    controls = None
    for (entity, control), rows in found.items():
        limit = F.lit(limits.get((entity, control), 0)).cast("long")
        part = rows.agg(F.count(F.lit(1)).alias("found")).select(
            F.lit(entity).alias("entity"), F.lit(control).alias("control"), "found", limit.alias("allowed"), (F.col("found") <= limit).alias("passed")
        )
        controls = part if controls is None else controls.unionByName(part)
    verdict = staged(f"{out}/controls")(controls.coalesce(1))
    if not spark.catalog.databaseExists(database):
        ensure_database(spark, database, new_run_folder(spark, f"catalog-{database}"))
    publish(verdict.select(F.current_timestamp().alias("run_at"), "*"), database, "cutover_signoff_history", mode="append")
    refused = verdict.where("NOT passed").orderBy("entity", "control").collect() if must_pass else []
    if refused:
        raise SignoffRefused("; ".join(f"{r.entity} {r.control}: {r.found} found, {r.allowed} allowed" for r in refused))
    return verdict


# ---- one person, several records ----------------------------------------------------------------


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of legacy and target customers that a document, an external reference or the crosswalk ties together.

    One row per customer number and system, with the group's lowest member as ``group_id``, its size, and how many
    of its members are in the target: above 1, a person may exist there twice.
    """
    tables = TableSet(spark, folder)
    member = lambda system, number: F.concat(F.lit(f"{system}:"), number)
    masters = {"LEGACY": tables.legacy_customer, "CORE": tables.core_customer}
    members, documents = None, None
    for system, master in masters.items():
        one = member(system, F.col("customer_no"))
        held = master.where("unique_id_name IS NOT NULL AND unique_id_value IS NOT NULL").select(one.alias("one"), "unique_id_name", "unique_id_value")
        part = master.select(F.lit(system).alias("system"), "customer_no", one.alias("node")).distinct()
        members, documents = (part, held) if members is None else (members.union(part), documents.union(held))
    legacy_number = F.when(F.col("ext_ref_no").endswith(SOURCE_SUFFIX), F.expr(f"left(ext_ref_no, char_length(ext_ref_no) - {len(SOURCE_SUFFIX)})"))
    ties = tables.customer_xwalk.select("source_customer", "dest_customer").union(tables.core_customer.select(legacy_number, "customer_no"))
    numbers = ties.select(member("LEGACY", F.col("source_customer")).alias("one"), member("CORE", F.col("dest_customer")).alias("other"))
    # A number that is in neither system ties nobody together.
    for end in ("one", "other"):
        numbers = numbers.hint("merge").join(members.select(F.col("node").alias(end)), end, "left_semi")
    # Each holder of a document is tied to its lowest one, so a document that many share makes no pairs.
    document = ["unique_id_name", "unique_id_value"]
    lowest = documents.groupBy(*document).agg(F.min("one").alias("other"), F.max("one").alias("highest")).where("other != highest")
    links = documents.hint("merge").join(lowest, document).select("one", "other").unionByName(numbers)
    labelled = members.join(connected(links), "node", "left").select("system", "customer_no", "node", F.coalesce("label", "node").alias("label"))
    groups = labelled.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count(F.lit(1)).alias("members"), F.count_if(F.col("system") == "CORE").alias("core_members")
    )
    return labelled.join(groups, "label").select("system", "customer_no", "group_id", "members", "core_members")


# ---- the code map that was really used -------------------------------------------------------------


def observed_code_map(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """What migrated records say each legacy code became, beside what the given code map makes of it.

    The most frequent target value counts. The proposed map is written to ``<out>/code_map``, in the columns of the given one.
    """
    tables = TableSet(spark, folder)
    out = out or new_run_folder(spark, "observed-codes")
    maps = CodeMaps(tables.code_map).validate()
    core_accounts = origin_rows(extract.account_split(tables), MIGRATED).distinct()
    pairs = {
        "legacy_customer": (tables.legacy_customer.distinct(), tables.core_customer.distinct(), F.concat("l.customer_no", F.lit(SOURCE_SUFFIX)) == F.col("c.ext_ref_no")),
        "legacy_account": (tables.legacy_account.distinct(), core_accounts, F.col("l.cust_ac_no") == F.col("c.cust_ac_no")),
    }
    counted = None
    for table, (legacy, core, same) in pairs.items():
        codes = [
            F.struct(F.lit(domain).alias("domain"), F.col(f"l.{column}").alias("src_code"), F.col(f"c.{column}").alias("dst_code"))
            for of, column, domain in UNMAPPED_CHECKS
            if of == table
        ]
        seen = legacy.alias("l").join(core.alias("c"), same).select(F.inline(F.array(*codes))).where("src_code IS NOT NULL")
        part = seen.groupBy("domain", "src_code", "dst_code").agg(F.count(F.lit(1)).alias("n"))
        counted = part if counted is None else counted.union(part)
    counted = counted.groupBy("domain", "src_code", "dst_code").agg(F.sum("n").alias("n"))
    order = F.struct(-F.col("n"), F.col("dst_code").isNull(), "dst_code")
    observed = counted.groupBy("domain", "src_code").agg(
        F.min_by(F.struct("dst_code", "n"), order).alias("top"), F.sum("n").alias("observations")
    )
    found = None
    for domain in sorted({domain for *_, domain in UNMAPPED_CHECKS}):
        given = remap(observed.where(F.col("domain") == domain).withColumn("given_code", F.col("src_code")), "given_code", maps.mapping(domain))
        if domain == "COUNTRY":
            given = remap_values(given, "given_code", customer.COUNTRY_OVERRIDES)
        found = given if found is None else found.unionByName(given)
    result = staged(f"{out}/observed")(
        found.select("domain", "src_code", F.col("top.dst_code").alias("dst_code"), "observations", F.col("top.n").alias("agreeing"), "given_code")
    )
    staged(f"{out}/code_map")(result.select("domain", "src_code", "dst_code"))
    return result


# ---- progress while uploads arrive -------------------------------------------------------------------


def cutover_progress(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hour by hour, how much of the expected migration has been uploaded, from the upload log read as a stream.

    The latest state is in ``<out>/latest``; called again with the same ``out``, the job goes on where it stopped.
    """
    tables = TableSet(spark, folder)
    out = out or new_run_folder(spark, "progress")
    customers = spark.read.parquet(audit.run_customer_transform(tables, f"{out}/customer"))
    accounts = spark.read.parquet(audit.run_account_transform(tables, f"{out}/account"))
    expected = staged(f"{out}/expected_keys")(upload_streams.target_keys(customers, accounts))
    stream = upload_streams.read_uploads(spark, f"{tables.folder}/{UPLOAD_LOG}")
    nothing = upload_streams.hourly_progress(expected.limit(0).withColumn("first_at", F.lit(None).cast("timestamp_ntz")), expected)
    nothing.write.mode("append").parquet(f"{out}/latest")
    upload_streams.run_progress(stream, expected, f"{out}/latest", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/latest")
