"""Checks to run before the migration's rules do: crosswalk, code maps, lookups and upload log.

Like the jobs of ``cutover.plans.queries``, each is a function of ``(spark, folder)``
that returns a DataFrame. Those that write take the run's folder as ``out`` and
replace what is there; without it they take a fresh one in the shared work folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.columns import quoted
from cutover.operators import crosswalk, scope
from cutover.operators.lookup import CONFLICT_MESSAGE, CodeMapConflict, clean_code_map
from cutover.operators.quality import rows_in
from cutover.operators.skew import grid_join
from cutover.operators.split import PRE_EXISTING, origin_rows
from cutover.plans import audit, extract
from cutover.session import new_run_folder
from cutover.sources.sinks import staged, write_dataset
from cutover.sources.tables import CUSTOMER, TableSet, read_code_map_csv


def load_code_maps(spark: SparkSession, files: Mapping[str, str], out: str) -> DataFrame:
    """Read code maps from CSV files, one per domain, and publish the checked map as ``<out>/code_map``.

    A code with two different targets fails the job with ``CodeMapConflict``; its rows are then in
    ``<out>/quarantine``, and an earlier checked map stays. ``TableSet(..., elsewhere={"code_map": ...})``
    lets the transforms take the result.
    """
    clean, conflicts = clean_code_map(read_code_map_csv(spark, files))
    torn = staged(f"{out}/quarantine")(conflicts)
    first = torn.orderBy("domain", "src_code").first()
    if first:
        raise CodeMapConflict(f"{CONFLICT_MESSAGE}: {first['domain']} {first['src_code']!r}; all rows are in {out}/quarantine")
    return staged(f"{out}/code_map")(clean)


def transform_fanout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lookup keys that would multiply customers or accounts in the transforms, and by how many rows."""
    tables = TableSet(spark, folder)
    return audit.customer_fan_out(tables).unionByName(audit.account_fan_out(tables))


def _same_name(one: Column, other: Column) -> Column:
    """Whether two names are equal but for letter case and outer spaces; NULL when either is."""
    return F.upper(F.trim(one)) == F.upper(F.trim(other))


def missed_customer_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of a legacy and an existing target customer with one identity document that the crosswalk doesn't merge.

    After the cutover such a person exists twice. Documents shared by many customers give every pair.
    """
    tables = TableSet(spark, folder)
    document = F.struct("unique_id_name", "unique_id_value").alias("document")

    def held(customers: DataFrame, number: str) -> DataFrame:
        known = customers.where("unique_id_name IS NOT NULL AND unique_id_value IS NOT NULL")
        return known.select(document, F.col("customer_no").alias(number), F.col("full_name").alias(f"name_{number}")).distinct()

    legacy = held(scope.customers_in_scope(tables.legacy_customer), "legacy_no")
    core = held(origin_rows(extract.customer_split(tables), PRE_EXISTING), "core_no")
    merged = tables.customer_xwalk.select(F.col("source_customer").alias("legacy_no"), F.col("dest_customer").alias("core_no"))
    pairs = grid_join(legacy, core, "document").join(merged, ["legacy_no", "core_no"], "left_anti")
    return pairs.select(
        "legacy_no",
        "core_no",
        F.col("document.unique_id_name").alias("unique_id_name"),
        F.col("document.unique_id_value").alias("unique_id_value"),
        _same_name(F.col("name_legacy_no"), F.col("name_core_no")).alias("same_name"),
    )


def crosswalk_merge_review(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy customers that the crosswalk merges into customers from before the cutover.

    Shows whether name and identity document agree, and how many accounts change hands.
    """
    tables = TableSet(spark, folder)
    compared = ["full_name", "unique_id_name", "unique_id_value"]

    def customers(table: DataFrame, number: str) -> DataFrame:
        return table.select(F.col("customer_no").alias(number), *[F.col(c).alias(f"{c}_{number}") for c in compared]).distinct()

    existing = rows_in(tables.core_customer, "customer_no", tables.baseline_keys(CUSTOMER), "key_value")
    merges = (
        tables.customer_xwalk.select("source_customer", "dest_customer")
        .distinct()
        .join(customers(tables.legacy_customer, "source_customer"), "source_customer")
        .join(customers(existing, "dest_customer"), "dest_customer")
    )
    accounts = (
        tables.legacy_account.where(F.col("cust_ac_no").isNotNull())
        .select(F.col("cust_no").alias("source_customer"), "cust_ac_no")
        .distinct()
        .groupBy("source_customer")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
    name, kind, value = ((F.col(f"{c}_source_customer"), F.col(f"{c}_dest_customer")) for c in compared)
    complete = kind[0].isNotNull() & kind[1].isNotNull() & value[0].isNotNull() & value[1].isNotNull()
    return merges.join(accounts, "source_customer", "left").select(
        "source_customer",
        "dest_customer",
        _same_name(*name).alias("same_name"),
        F.when(complete, (kind[0] == kind[1]) & (value[0] == value[1])).alias("same_document"),
        F.coalesce("accounts", F.lit(0).cast("long")).alias("accounts"),
    )


def crosswalk_resolved_rekey(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Legacy customers with the final numbers of their crosswalk chains.

    Written to ``<out>/customers``; the rows for which single links would give another number are also in
    ``<out>/one_hop_differs``.
    """
    tables = TableSet(spark, folder)
    out = out or new_run_folder(spark, "resolved-customers")
    customers = staged(f"{out}/customers")(
        crosswalk.rekey_resolved(tables.legacy_customer, "customer_no", tables.customer_xwalk)
    )
    write_dataset(customers.where("one_hop_differs"), f"{out}/one_hop_differs")
    return customers


def upload_late_rows(spark: SparkSession, folder: str, interval: str = "1 hour") -> DataFrame:
    """Per upload batch: its first row, how many rows came more than ``interval`` later, and the longest delay.

    The delay that covers all batches is the watermark a stream over the log would need.
    """
    uploads = TableSet(spark, folder).upload_key.select("batch_id", "uploaded_at")
    # Rows of one time are counted first, so a large batch reaches its task as few rows.
    times = uploads.groupBy("batch_id", "uploaded_at").agg(F.count(F.lit(1)).alias("n"))
    firsts = times.groupBy("batch_id").agg(F.min("uploaded_at").alias("first_upload_at"), F.max("uploaded_at").alias("last"))
    late = F.col("uploaded_at") > F.col("first_upload_at") + F.expr(f"INTERVAL {interval}")
    counted = (
        times.join(firsts, "batch_id")
        .groupBy("batch_id", "first_upload_at", "last")
        .agg(F.sum("n").alias("rows"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("late_rows"))
    )
    delay = F.expr("CAST(CAST(last - first_upload_at AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
    return counted.select("batch_id", "first_upload_at", "rows", "late_rows", delay.alias("max_delay_seconds"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the four master tables: rows, NULLs, distinct values, and for text also blanks, length and top value.

    Equal values of a column are counted before they are shuffled; all columns of a table take one pass.
    """
    tables = TableSet(spark, folder)
    parts = None
    for name in ("legacy_customer", "legacy_account", "core_customer", "core_account"):
        table = tables.read(name)
        cells = [
            F.struct(F.lit(c.lower()).alias("column_name"), F.lit(kind == "string").alias("text"), quoted(c).cast("string").alias("value"))
            for c, kind in table.dtypes
        ]
        counted = table.select(F.inline(F.array(*cells))).groupBy("column_name", "text", "value").agg(F.count(F.lit(1)).alias("n"))
        part = counted.select(F.lit(name).alias("table_name"), "*")
        parts = part if parts is None else parts.unionByName(part)
    value, n = F.col("value"), F.col("n")
    known = value.isNotNull()
    none = F.lit(0).cast("long")
    sums = parts.groupBy("table_name", "column_name", "text").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(~known, n)), none).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.trim(value) == "", n)), none).alias("blanks"),
        F.max(F.char_length(value)).alias("max_length"),
        # The most frequent value; of equals the first by code point.
        F.min(F.when(known, F.struct((-n).alias("n"), value.alias("value")))).alias("top"),
    )
    only_text = {
        "blanks": F.col("blanks"), "max_length": F.col("max_length"), "top_value": F.col("top.value"), "top_rows": F.coalesce(-F.col("top.n"), none)
    }
    return sums.select(
        "table_name", "column_name", "rows", "nulls", "distinct_values", *[F.when(F.col("text"), c).alias(a) for a, c in only_text.items()]
    )
