"""Data-quality checks that run before or beside the migration rules.

Each check is an aggregation that combines map-side before it shuffles, so
hot keys and large groups of copies are collapsed early. Matching against
lists of keys uses semi and anti joins (NULL never matches).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import quoted, resolve


def conflicting_targets(
    df: DataFrame, by: Sequence[str], target: str, targets_name: str = "targets", rows_name: str = "rows"
) -> DataFrame:
    """Groups (non-NULL last key) whose rows carry two or more distinct targets, NULL counting as one.

    Identical repeated rows are not conflicts. Output: the ``by`` columns, the
    number of distinct targets and the number of rows.
    """
    keys = [quoted(resolve(df, c)) for c in by]
    t = quoted(resolve(df, target))
    distinct_targets = F.countDistinct(t) + F.max(t.isNull().cast("int"))
    return (
        df.where(keys[-1].isNotNull())
        .groupBy(*keys)
        .agg(distinct_targets.cast("bigint").alias(targets_name), F.count(F.lit(1)).alias(rows_name))
        .where(F.col(targets_name) >= 2)
    )


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Non-NULL key values on two or more rows: row count and distinct whole rows.

    Copies are collapsed by a first aggregation on whole rows (map-side), so a
    key with many identical rows costs little; the second counts per key.
    """
    k = resolve(df, key)
    per_row = df.where(quoted(k).isNotNull()).groupBy(*[quoted(c) for c in df.columns]).agg(
        F.count(F.lit(1)).alias("__n")
    )
    return (
        per_row.groupBy(quoted(k).alias("key_value"))
        .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), "key_value", "rows", "variants")
    )


def unmapped_codes(
    tables: Mapping[str, DataFrame],
    checks: Iterable[tuple[str, str, str]],
    code_map: DataFrame,
) -> DataFrame:
    """Codes with no entry in their code-map domain, with the rows carrying each.

    ``checks`` lists ``(table, column, domain)``. Values are counted first (one
    aggregation per table, all columns at once), then the distinct codes are
    matched against the domain's non-NULL source codes with an anti join.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, column, domain in checks:
        by_table.setdefault(table, []).append((column, domain))
    counted = None
    for table, cols in by_table.items():
        df = tables[table]
        long = df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(d).alias("domain"),
                            quoted(resolve(df, c)).alias("code"),
                        )
                        for c, d in cols
                    ]
                )
            )
        ).where(F.col("code").isNotNull())
        part = long.groupBy("column_name", "domain", "code").agg(F.count(F.lit(1)).alias("rows"))
        part = part.select(F.lit(table).alias("table_name"), "column_name", "domain", "code", "rows")
        counted = part if counted is None else counted.unionByName(part)
    known = code_map.where(F.col("src_code").isNotNull()).select(
        F.col("domain").alias("__d"), F.col("src_code").alias("__s")
    ).distinct()
    missing = counted.join(
        known, (F.col("domain") == F.col("__d")) & (F.col("code") == F.col("__s")), "left_anti"
    )
    return missing.select("table_name", "column_name", "code", "rows")


def pairs_without_entry(
    df: DataFrame, pair: Sequence[str], table: DataFrame, table_pair: Sequence[str], rows_name: str = "rows"
) -> DataFrame:
    """Value pairs of ``df`` (NULLs grouped as values) with no matching row in ``table``.

    A NULL part never matches. Counts are taken before the match, so the anti
    join sees one row per distinct pair.
    """
    counted = df.groupBy(*[quoted(resolve(df, c)) for c in pair]).agg(F.count(F.lit(1)).alias(rows_name))
    right = table.select(
        *[quoted(resolve(table, c)).alias(f"__p{i}") for i, c in enumerate(table_pair)]
    ).distinct()
    cond = None
    for i, c in enumerate(pair):
        term = quoted(resolve(df, c)) == F.col(f"__p{i}")
        cond = term if cond is None else cond & term
    return counted.join(right, cond, "left_anti")


def rows_not_in(df: DataFrame, key: str, keys: DataFrame, key_column: str) -> DataFrame:
    """Rows whose key equals no value of ``keys``; NULL keys are kept (they match nothing)."""
    right = keys.select(quoted(key_column).alias("__k")).where(F.col("__k").isNotNull())
    # Keys of a wide table are far larger than Spark estimates, so they may not be broadcast.
    return df.hint("merge").join(right, quoted(resolve(df, key)) == F.col("__k"), "left_anti")


def rows_in(df: DataFrame, key: str, keys: DataFrame, key_column: str) -> DataFrame:
    """Rows whose non-NULL key equals some value of ``keys``; repeats in ``keys`` do not multiply."""
    right = keys.select(quoted(key_column).alias("__k")).where(F.col("__k").isNotNull())
    return df.join(right, quoted(resolve(df, key)) == F.col("__k"), "left_semi")
