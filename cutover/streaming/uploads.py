"""Streaming jobs over the migration's upload log.

The upload log arrives as files of ``(entity, key_value, batch_id,
uploaded_at, source_file)`` rows, in any order; re-run batches repeat their
keys and some rows arrive days late. Both jobs keep their progress in a
checkpoint folder, so a stopped job restarts where it left off without losing
or double counting rows:

* ``batch_landing`` keeps, per upload batch and entity, the number of distinct
  keys uploaded, how many of them exist in the target, and the first and last
  upload times. Keys are deduplicated with streaming state (exact, however late
  a repeat arrives), matched against the static target keys, and aggregated
  together with the raw rows in one stateful aggregation. Each trigger rewrites
  the small per-batch result table, so it always holds the latest counts.
* ``uploaded_accounts`` emits each target account row whose number was
  uploaded, exactly once: keys are deduplicated with state, joined to the static
  account table, and appended to a file sink whose commit log makes the output
  exactly-once across restarts.
* ``hourly_progress`` tells, hour by hour, how many expected keys have been uploaded
  so far. The state keeps each key's earliest upload, so a late row moves its key to an
  earlier hour.

No watermark bounds the deduplication state: late rows must still count, so
the state holds one entry per distinct key, spread over the state store's
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cutover.sources.tables import ACCOUNT, CUSTOMER

UPLOAD_SCHEMA = "entity string, key_value string, batch_id bigint, uploaded_at timestamp_ntz, source_file string"


def read_uploads(
    spark: SparkSession,
    folder: str,
    schema: str = UPLOAD_SCHEMA,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The upload log as a stream of the Parquet files in ``folder``, which may be a pattern of paths."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def target_keys(core_customer: DataFrame, core_account: DataFrame) -> DataFrame:
    """Distinct ``(entity, key_value)`` present in the target tables."""
    customers = core_customer.select(F.lit(CUSTOMER).alias("entity"), F.col("customer_no").alias("key_value"))
    accounts = core_account.select(F.lit(ACCOUNT).alias("entity"), F.col("cust_ac_no").alias("key_value"))
    return customers.unionByName(accounts).where(F.col("key_value").isNotNull()).distinct()


def batch_landing(uploads: DataFrame, landed: DataFrame) -> DataFrame:
    """Streaming per-(batch, entity) landing counts; run it in complete output mode."""
    firsts = uploads.where(F.col("key_value").isNotNull()).dropDuplicates(["batch_id", "entity", "key_value"])
    marked = firsts.join(landed.withColumn("__landed", F.lit(1)), ["entity", "key_value"], "left").select(
        "batch_id",
        "entity",
        F.lit(1).alias("__new"),
        F.coalesce(F.col("__landed"), F.lit(0)).alias("__landed"),
        F.lit(None).cast("timestamp_ntz").alias("__at"),
    )
    times = uploads.select(
        "batch_id", "entity", F.lit(0).alias("__new"), F.lit(0).alias("__landed"), F.col("uploaded_at").alias("__at")
    )
    return (
        marked.unionByName(times)
        .groupBy("batch_id", "entity")
        .agg(
            F.sum("__new").cast("bigint").alias("uploaded_keys"),
            F.sum("__landed").cast("bigint").alias("landed_keys"),
            F.min("__at").alias("first_upload_at"),
            F.max("__at").alias("last_upload_at"),
        )
    )


def run_batch_landing(
    uploads: DataFrame, landed: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the landing job; each trigger overwrites ``out_path`` with the latest per-batch counts."""

    def write_latest(batch: DataFrame, epoch_id: int) -> None:
        # One small file; coalesce(1) would pull the aggregation before it into one task too.
        batch.repartition(1).write.mode("overwrite").parquet(out_path)

    writer = (
        batch_landing(uploads, landed)
        .writeStream.outputMode("complete")
        .foreachBatch(write_latest)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def uploaded_accounts(uploads: DataFrame, core_account: DataFrame) -> DataFrame:
    """Streaming target account rows whose number was uploaded, each exactly once."""
    keys = (
        uploads.where((F.col("entity") == ACCOUNT) & F.col("key_value").isNotNull())
        .select("key_value")
        .dropDuplicates(["key_value"])
    )
    return core_account.join(keys, core_account["cust_ac_no"] == keys["key_value"], "inner").select(
        *[core_account[c] for c in core_account.columns]
    )


def run_uploaded_accounts(
    uploads: DataFrame, core_account: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the extract; rows are appended to ``out_path`` exactly once across restarts."""
    writer = (
        uploaded_accounts(uploads, core_account)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_progress(firsts: DataFrame, expected: DataFrame) -> DataFrame:
    """Keys by the hour of their first upload ``(entity, key_value, first_at)``, running totals, and the share of all expected ones."""
    hours = firsts.groupBy("entity", F.date_trunc("hour", "first_at").cast("timestamp_ntz").alias("hour")).agg(F.count(F.lit(1)).alias("new_keys"))
    so_far = Window.partitionBy("entity").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    totals = expected.groupBy("entity").agg(F.count(F.lit(1)).alias("expected_keys"))
    return (
        hours.withColumn("total_keys", F.sum("new_keys").over(so_far))
        .join(totals, "entity")
        .select("entity", "hour", "new_keys", "total_keys", "expected_keys", (F.col("total_keys") / F.col("expected_keys")).alias("share"))
    )


def run_progress(uploads: DataFrame, expected: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the progress job; each trigger overwrites ``out_path`` with the latest hours. Only expected keys enter the state."""

    def write_latest(batch: DataFrame, epoch_id: int) -> None:
        hourly_progress(batch, expected).repartition(1).write.mode("overwrite").parquet(out_path)

    firsts = uploads.join(expected, ["entity", "key_value"]).groupBy("entity", "key_value").agg(F.min("uploaded_at").alias("first_at"))
    writer = firsts.writeStream.outputMode("complete").foreachBatch(write_latest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
