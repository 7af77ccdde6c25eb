"""Financial and per-branch controls over a reconciliation.

Both controls tag the rows of the two sides and aggregate once, instead of
aggregating each side and joining the results: NULL group values then need no
null-safe join, and each side is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.columns import quoted


def control_totals(expected: DataFrame, actual: DataFrame, by: str, amount: str) -> DataFrame:
    """Per value of ``by`` (NULL being a value): row counts and amount totals of both sides.

    Totals ignore NULL amounts and are NULL when a side has no non-NULL amount;
    the gap reads a NULL total as 0. Decimal arithmetic stays exact.
    """
    tagged = expected.select(quoted(by).alias(by), quoted(amount).alias("__amt"), F.lit(True).alias("__e")).unionByName(
        actual.select(quoted(by).alias(by), quoted(amount).alias("__amt"), F.lit(False).alias("__e"))
    )
    totals = tagged.groupBy(by).agg(
        F.count(F.when(F.col("__e"), 1)).alias("expected_accounts"),
        F.count(F.when(~F.col("__e"), 1)).alias("actual_accounts"),
        F.sum(F.when(F.col("__e"), F.col("__amt"))).alias("expected_balance"),
        F.sum(F.when(~F.col("__e"), F.col("__amt"))).alias("actual_balance"),
    )
    zero = F.lit(0).cast("decimal(30,2)")
    return totals.select(
        by,
        "expected_accounts",
        "actual_accounts",
        F.col("expected_balance").cast("decimal(30,2)").alias("expected_balance"),
        F.col("actual_balance").cast("decimal(30,2)").alias("actual_balance"),
        (F.coalesce(F.col("actual_balance"), zero) - F.coalesce(F.col("expected_balance"), zero))
        .cast("decimal(31,2)")
        .alias("balance_gap"),
    )


def exception_share(
    exceptions: DataFrame, expected: DataFrame, actual: DataFrame, key: str, group: str, unit: str = "accounts"
) -> DataFrame:
    """Per ``group`` of the actual rows and compared column: keys with exceptions and their share.

    ``unit`` names the counted keys in the output (``accounts`` and
    ``migrated_accounts`` by default).

    Migrated accounts are the distinct non-NULL keys present on both sides. A
    key's group is taken from its actual rows; a key in several groups counts
    in each, and NULL is a group. The keys of all rows are merged, as they are
    too many to broadcast, whatever Spark estimates for a key of a wide table.
    """
    key_groups = actual.where(quoted(key).isNotNull()).select(quoted(key).alias("__k"), quoted(group).alias(group)).distinct()
    expected_keys = expected.where(quoted(key).isNotNull()).select(quoted(key).alias("__k")).distinct()
    migrated = key_groups.hint("merge").join(expected_keys, "__k", "left_semi")
    per_group = migrated.groupBy(group).agg(F.count(F.lit(1)).alias(f"migrated_{unit}"))
    flagged = exceptions.select(quoted(key).alias("__k"), "column_name").distinct()
    hits = (
        flagged.hint("merge").join(key_groups, "__k")
        .groupBy(group, "column_name")
        .agg(F.count(F.lit(1)).alias(unit))
    )
    joined = hits.join(per_group, hits[group].eqNullSafe(per_group[group]))
    return joined.select(
        hits[group].alias(group),
        "column_name",
        unit,
        f"migrated_{unit}",
        (F.col(unit) / F.col(f"migrated_{unit}")).cast("double").alias("share"),
    )


def top_owners(tables: dict[str, DataFrame], owner: str, k: int) -> DataFrame:
    """The ``k`` owners with most rows in each table, with their share of the table's rows.

    Rows are counted per owner with a partial aggregation (NULL is an owner
    value); the ranking keeps only the top rows of each table in every task
    before the shuffle. Ties are broken by owner, ascending.
    """
    per_owner = None
    for name, df in tables.items():
        part = df.groupBy(quoted(owner).alias("owner")).agg(F.count(F.lit(1)).alias("accounts"))
        part = part.select(F.lit(name).alias("table_name"), "owner", "accounts")
        per_owner = part if per_owner is None else per_owner.unionByName(part)
    order = Window.partitionBy("table_name").orderBy(F.col("accounts").desc(), F.col("owner").asc_nulls_first())
    ranked = per_owner.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    totals = per_owner.groupBy("table_name").agg(F.sum("accounts").alias("__total"))
    return ranked.join(totals, "table_name").select(
        "table_name",
        F.col("owner").alias(owner),
        "accounts",
        (F.col("accounts") / F.col("__total")).cast("double").alias("share"),
        F.col("rank").cast("int").alias("rank"),
    )


def exception_patterns(exceptions: DataFrame, key: str) -> DataFrame:
    """Per compared column and (expected, actual) text pair: keys carrying it and report rows.

    A mapping error repeats the same pair on many keys, so large groups point
    at rules rather than at single records. Keys are counted exactly with two
    aggregations, each combining map-side; NULL values form their own pairs.
    """
    per_key = exceptions.groupBy("column_name", "expected_value", "actual_value", quoted(key).alias("__k")).agg(
        F.count(F.lit(1)).alias("__n")
    )
    return per_key.groupBy("column_name", "expected_value", "actual_value").agg(
        F.count(F.col("__k")).alias("keys"), F.sum("__n").cast("bigint").alias("rows")
    )


def compare_exceptions(earlier: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """What became of each (key, column) with exceptions between two runs: ``FIXED``, ``NEW``, ``CHANGED`` or ``REMAINS``.

    A column changed if its distinct pairs of expected and actual values did; NULL
    equals NULL. Both reports are tagged and aggregated together, first by pair and then
    by column, so repeats and row order don't matter and no list is built.
    """
    values = [quoted(key).alias(key), "column_name", "expected_value", "actual_value"]
    tagged = earlier.select(*values, F.lit(True).alias("__old")).unionByName(current.select(*values, F.lit(False).alias("__old")))
    pairs = tagged.groupBy(*[quoted(c) for c in (key, "column_name", "expected_value", "actual_value")]).agg(
        F.bool_or("__old").alias("__before"), F.bool_or(~F.col("__old")).alias("__after")
    )
    columns = pairs.groupBy(quoted(key), "column_name").agg(
        F.bool_or("__before").alias("__was"),
        F.bool_or("__after").alias("__is"),
        F.bool_and(F.col("__before") & F.col("__after")).alias("__same"),
    )
    status = (
        F.when(~F.col("__is"), "FIXED").when(~F.col("__was"), "NEW").when(F.col("__same"), "REMAINS").otherwise("CHANGED")
    )
    return columns.select(quoted(key), "column_name", status.alias("status"))
