"""Scope filters: which legacy rows the migration covers.

Comparisons are exact text. A NULL in any tested column drops the row, as SQL
three-valued logic does; the filters are plain predicates so they push down to
the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import quoted, resolve

# Branches left out of the migration.
EXCLUDED_BRANCHES = ("111", "222")

# Record status of an open record.
OPEN = "O"

# Product type the account rules do not cover (term deposits).
TERM_DEPOSIT = "Y"


def open_outside_branches(
    status: Column, branch: Column, excluded: Iterable[str] = EXCLUDED_BRANCHES
) -> Column:
    return (status == F.lit(OPEN)) & ~branch.isin(*excluded)


def customers_in_scope(
    df: DataFrame,
    status: str = "record_stat",
    branch: str = "local_branch",
    excluded: Iterable[str] = EXCLUDED_BRANCHES,
) -> DataFrame:
    """Open customer records outside the excluded branches."""
    return df.where(
        open_outside_branches(quoted(resolve(df, status)), quoted(resolve(df, branch)), excluded)
    )


def exclude_product(df: DataFrame, column: str = "account_type", product: str = TERM_DEPOSIT) -> DataFrame:
    """Drop one product type; a NULL type is dropped too."""
    return df.where(quoted(resolve(df, column)) != F.lit(product))


def accounts_in_scope(
    df: DataFrame,
    product_column: str = "account_type",
    status: str = "record_stat",
    branch: str = "branch_code",
    excluded: Iterable[str] = EXCLUDED_BRANCHES,
) -> DataFrame:
    """Accounts other than term deposits, open, outside the excluded branches."""
    return exclude_product(df, product_column).where(
        open_outside_branches(quoted(resolve(df, status)), quoted(resolve(df, branch)), excluded)
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are NULL in every column."""
    return df.na.drop(how="all")
