"""Column fills used by the migration rules.

Each function takes one column name or a list and rewrites them in a single
projection. Names resolve case-insensitively; absent target columns are
created where the rule says so.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import as_list, quoted, replace_columns, resolve


def copy_column(df: DataFrame, targets: str | Iterable[str], source: str) -> DataFrame:
    """Copy ``source`` over every target, creating targets that do not exist."""
    src = quoted(resolve(df, source))
    return replace_columns(df, {t: src for t in as_list(targets)})


def set_constant(df: DataFrame, targets: str | Iterable[str], value) -> DataFrame:
    """Set every target to a constant on every row; targets take the literal's type."""
    return replace_columns(df, {t: F.lit(value) for t in as_list(targets)})


def blank(df: DataFrame, targets: str | Iterable[str], data_type: str = "string") -> DataFrame:
    """Set every target to NULL of ``data_type`` (string by default) on every row."""
    return replace_columns(
        df, {resolve(df, t): F.lit(None).cast(data_type) for t in as_list(targets)}
    )


def backfill(df: DataFrame, targets: str | Iterable[str], source: str) -> DataFrame:
    """Where a target is NULL, take the value of ``source``."""
    src = quoted(resolve(df, source))
    return replace_columns(
        df, {resolve(df, t): F.coalesce(quoted(resolve(df, t)), src) for t in as_list(targets)}
    )


def repoint(df: DataFrame, targets: str | Iterable[str], source: str) -> DataFrame:
    """Where a target is set (not NULL), replace it with ``source``, even a NULL one.

    Used to point self-references such as a liability number at the row's new key.
    """
    src = quoted(resolve(df, source))
    out = {}
    for t in as_list(targets):
        name = resolve(df, t)
        out[name] = F.when(quoted(name).isNotNull(), src)
    return replace_columns(df, out)


def fill_nulls(df: DataFrame, targets: str | Iterable[str], value) -> DataFrame:
    """One constant for NULLs across a list of columns."""
    return replace_columns(
        df,
        {resolve(df, t): F.coalesce(quoted(resolve(df, t)), F.lit(value)) for t in as_list(targets)},
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Per-column defaults for NULL values; empty strings are left alone.

    An absent column is an error, so a misspelt default cannot pass silently.
    """
    return replace_columns(
        df,
        {
            resolve(df, name): F.coalesce(quoted(resolve(df, name)), F.lit(value))
            for name, value in defaults.items()
        },
    )
