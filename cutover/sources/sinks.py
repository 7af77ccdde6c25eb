"""Writers: staged Parquet datasets, routed splits, reconciliation reports, catalog tables.

Every write overwrites its target, so a rerun after a stop replaces partial
output. Write errors propagate and fail the job. Writers are the only place
where the library runs actions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.columns import quoted
from cutover.operators.reconcile import Reconciliation, sample_per_column, with_marker, without_marker


def write_dataset(
    df: DataFrame, path: str, files: int | None = None, balance: bool = False, mode: str = "overwrite"
) -> str:
    """Write a Parquet dataset at ``path``, overwriting by default (``mode="append"`` adds files).

    By default each task of the final stage writes its own file, with no extra
    shuffle. ``files`` fixes the number of output files with a repartition;
    ``balance`` asks AQE to even out file sizes with a rebalance. Both cost a
    full shuffle of the data, so they are opt-in.
    """
    out = df
    if files:
        out = df.repartition(files)
    elif balance:
        out = df.hint("rebalance")
    out.write.mode(mode).parquet(path)
    return path


def staged(path: str):
    """A stage function: write a DataFrame to ``path`` (overwriting) and read it back.

    Cuts lineage at a written table in a shared folder, so later steps that
    read the rows several times scan them instead of recomputing them.
    """

    def stage(df: DataFrame) -> DataFrame:
        write_dataset(df, path)
        return df.sparkSession.read.parquet(path)

    return stage


def write_split(split: DataFrame, path: str, origin: str = "origin") -> str:
    """Write a tagged split in one pass, one folder per origin (``origin=data1``, ``origin=data2``).

    The merged table is scanned once for both outputs; overwrite replaces the
    whole split, partial folders from an earlier stopped run included.
    """
    split.write.mode("overwrite").partitionBy(origin).parquet(path)
    return path


def read_split_part(spark: SparkSession, path: str, value: str, origin: str = "origin") -> DataFrame:
    """The rows of one origin of a written split (the partition folder is pruned)."""
    return spark.read.parquet(path).where(F.col(origin) == value).drop(origin)


def written_split(split: DataFrame, path: str, origin: str = "origin") -> DataFrame:
    """Write a tagged split (see ``write_split``) and return it as written, with its own column order."""
    write_split(split, path, origin)
    return split.sparkSession.read.schema(split.schema).parquet(path).select(*[quoted(c) for c in split.columns])


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the catalog database if needed, at ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def publish(df: DataFrame, database: str, table: str, mode: str = "overwrite") -> str:
    """Write a catalog table ``database.table``, overwriting by default (names are lower case in the catalog)."""
    name = f"`{database}`.`{table.lower()}`"
    df.write.mode(mode).format("parquet").saveAsTable(name)
    return f"{database}.{table.lower()}"


def write_exceptions(rec: Reconciliation, path: str) -> DataFrame:
    """Write the exception report, overwriting, and return it as written.

    The exceptions are computed once; the marker row of a clean run is added
    afterwards, from a look at the written report.
    """
    read = rec.expected.sparkSession.read
    write_dataset(rec.exceptions().withColumn(rec.key, quoted(rec.key).cast("string")), path)
    if read.parquet(path).isEmpty():
        write_dataset(with_marker(read.parquet(path), rec.key), path, mode="append")
    return read.parquet(path)


@dataclass
class ReportPaths:
    root: str

    @property
    def missing(self) -> str:
        return f"{self.root}/in_scope_not_migrated"

    @property
    def unexpected(self) -> str:
        return f"{self.root}/migrated_not_in_scope"

    @property
    def migrated(self) -> str:
        return f"{self.root}/migrated"

    @property
    def counts(self) -> str:
        return f"{self.root}/completeness_counts"

    @property
    def report(self) -> str:
        return f"{self.root}/exceptions"

    @property
    def sample(self) -> str:
        return f"{self.root}/sample"

    @property
    def summary(self) -> str:
        return f"{self.root}/grouped"


def write_reconciliation(
    rec: Reconciliation,
    folder: str,
    database: str | None = None,
    migrated: bool = True,
) -> ReportPaths:
    """Write every report of a reconciliation under ``folder`` and optionally publish them.

    With ``database`` the counts, key lists, sample and summary are also
    published as catalog tables (the database is created if missing).
    ``migrated=False`` skips the report of whole migrated expected rows.

    The per-key presence counts feed three reports, so they are kept (memory
    and disk) while those are written; lost blocks are recomputed from lineage.
    The exceptions are computed once, into the report folder; a clean run's
    marker row is appended after checking the written report. The sample and
    summary are read back from the report, which cuts their lineage there.
    """
    spark = rec.expected.sparkSession
    paths = ReportPaths(folder.rstrip("/"))
    presence = rec.key_presence().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_dataset(rec.missing_keys(presence), paths.missing)
        write_dataset(rec.unexpected_keys(presence), paths.unexpected)
        write_dataset(rec.completeness_counts(presence).coalesce(1), paths.counts)
    finally:
        presence.unpersist()
    if migrated:
        write_dataset(rec.migrated_rows(), paths.migrated)
    report = write_exceptions(rec, paths.report)
    write_dataset(sample_per_column(without_marker(report, rec.key), rec.key), paths.sample)
    write_dataset(rec.exception_summary(report), paths.summary)
    if database:
        ensure_database(spark, database)
        table = rec.table_name.lower()
        publish(spark.read.parquet(paths.counts), database, f"{table}_completeness_counts")
        publish(spark.read.parquet(paths.missing), database, f"{table}_in_scope_not_migrated")
        publish(spark.read.parquet(paths.unexpected), database, f"{table}_migrated_not_in_scope")
        publish(spark.read.parquet(paths.sample), database, f"{table}_sample")
        publish(spark.read.parquet(paths.summary), database, f"{table}_grouped")
    return paths
