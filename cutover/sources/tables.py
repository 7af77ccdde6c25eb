"""Reading staged tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMER = "CUSTOMER"
ACCOUNT = "ACCOUNT"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan with the stored schema; filters and projections push down."""
    return spark.read.parquet(path)


CODE_MAP_SCHEMA = "src_code string, dst_code string"


def read_code_map_csv(spark: SparkSession, files: str | Mapping[str, str]) -> DataFrame:
    """Code maps kept as CSV, as ``domain, src_code, dst_code``.

    ``files`` is the path of one map with these columns, or gives the path of each domain's own file
    or folder: ``{domain: path}``. Files have a header and RFC 4180 quoting. Codes are text and come back as they are:
    leading zeros, case, outer spaces, commas, quotes and line breaks stay. An empty field is NULL,
    quoted or not. A line with another number of fields fails the job.
    """

    def read(path: str, schema: str) -> DataFrame:
        options = {"header": True, "multiLine": True, "escape": '"', "enforceSchema": False, "mode": "FAILFAST"}
        codes = spark.read.schema(schema).options(**options).csv(path)
        return codes.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in codes.columns])

    whole = f"domain string, {CODE_MAP_SCHEMA}"
    if isinstance(files, str):
        return read(files, whole)
    maps = spark.createDataFrame([], whole)
    for domain, path in files.items():
        maps = maps.unionByName(read(path, CODE_MAP_SCHEMA).select(F.lit(domain).alias("domain"), "*"))
    return maps


class TableSet:
    """The migration's tables, read lazily by name from ``<folder>/<name>.parquet``.

    Table names follow the bank migration layout: legacy_customer,
    legacy_account, core_customer, core_account, customer_xwalk, baseline_key,
    upload_key, code_map, class_map, account_class and status_gl.
    ``elsewhere`` gives the paths of tables that replace those of the folder, such
    as a checked code map.
    """

    def __init__(self, spark: SparkSession, folder: str, elsewhere: Mapping[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.elsewhere = dict(elsewhere or {})

    def path(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.folder}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    @cached_property
    def legacy_customer(self) -> DataFrame:
        return self.read("legacy_customer")

    @cached_property
    def legacy_account(self) -> DataFrame:
        return self.read("legacy_account")

    @cached_property
    def core_customer(self) -> DataFrame:
        return self.read("core_customer")

    @cached_property
    def core_account(self) -> DataFrame:
        return self.read("core_account")

    @cached_property
    def customer_xwalk(self) -> DataFrame:
        return self.read("customer_xwalk")

    @cached_property
    def baseline_key(self) -> DataFrame:
        return self.read("baseline_key")

    @cached_property
    def upload_key(self) -> DataFrame:
        return self.read("upload_key")

    @cached_property
    def code_map(self) -> DataFrame:
        return self.read("code_map")

    @cached_property
    def class_map(self) -> DataFrame:
        return self.read("class_map")

    @cached_property
    def account_class(self) -> DataFrame:
        return self.read("account_class")

    @cached_property
    def status_gl(self) -> DataFrame:
        return self.read("status_gl")

    def baseline_keys(self, entity: str) -> DataFrame:
        """Pre-cutover keys of one entity, as a one-column ``key_value`` list."""
        return key_list(self.baseline_key, entity)

    def upload_keys(self, entity: str) -> DataFrame:
        """Keys loaded by the migration's upload batches, late batches included."""
        return key_list(self.upload_key, entity)


def key_list(log: DataFrame, entity: str) -> DataFrame:
    """Non-NULL ``key_value`` of one entity from a key log; repeats are kept."""
    return log.where((F.col("entity") == entity) & F.col("key_value").isNotNull()).select(
        "key_value"
    )
