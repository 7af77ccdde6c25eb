"""Column-name helpers.

Column names in the migration tables are treated as case-insensitive, as
Spark resolves them by default. These helpers resolve a requested name to the
spelling a DataFrame actually carries, so that rewritten columns keep their
original spelling and position.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_list(names: str | Iterable[str]) -> list[str]:
    """One name or several, as a list; one name behaves as a list of one."""
    if isinstance(names, str):
        return [names]
    return list(names)


def resolve(df: DataFrame, name: str) -> str:
    """The DataFrame's own spelling of ``name``, matched case-insensitively."""
    lowered = name.lower()
    for existing in df.columns:
        if existing.lower() == lowered:
            return existing
    raise KeyError(f"column {name!r} not found among {df.columns}")


def has_column(df: DataFrame, name: str) -> bool:
    lowered = name.lower()
    return any(c.lower() == lowered for c in df.columns)


def quoted(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def replace_columns(df: DataFrame, new_values: dict[str, Column]) -> DataFrame:
    """Replace (or append) columns in one projection, keeping column order.

    All expressions are evaluated against the input, not in sequence. Existing
    columns are matched case-insensitively and keep their spelling and
    position; names not present are appended at the end.
    """
    resolved = {}
    for name, expr in new_values.items():
        resolved[resolve(df, name) if has_column(df, name) else name] = expr
    return df.withColumns(resolved)


def helper_name(df: DataFrame, stem: str) -> str:
    """A column name that cannot collide with the DataFrame's own columns."""
    taken = {c.lower() for c in df.columns}
    candidate = f"__{stem}"
    n = 0
    while candidate.lower() in taken:
        n += 1
        candidate = f"__{stem}_{n}"
    return candidate
