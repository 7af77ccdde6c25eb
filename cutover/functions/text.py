"""Text rules of the migration: tags, character clean-up and address merging."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import as_list, quoted, replace_columns, resolve

# Characters the target system rejects in address lines.
REJECTED_ADDRESS_CHARS = "<>~;^"

# Suffix that marks a number as coming from the legacy (source) system.
SOURCE_SUFFIX = "_data2"

# Maximum length of a merged address line in the target.
ADDRESS_LINE_LENGTH = 105


def tag(df: DataFrame, target: str, source: str, suffix: str = SOURCE_SUFFIX) -> DataFrame:
    """``target`` = ``source`` followed by ``suffix``; NULL when the source is NULL."""
    return replace_columns(df, {target: F.concat(quoted(resolve(df, source)), F.lit(suffix))})


def strip_chars(
    df: DataFrame, columns: str | Iterable[str], chars: str = REJECTED_ADDRESS_CHARS
) -> DataFrame:
    """Remove every occurrence of each character in ``chars``; NULL stays NULL."""
    return replace_columns(
        df,
        {resolve(df, c): F.translate(quoted(resolve(df, c)), chars, "") for c in as_list(columns)},
    )


def merged_lines(line2: Column, line3: Column, width: int = ADDRESS_LINE_LENGTH) -> Column:
    """Merge two address lines into one.

    When ``line2`` is NULL the result is ``'-'`` followed by ``line3`` (NULL if
    that is NULL too) and is not cut. Otherwise the non-NULL lines are joined
    by ``'-'`` and cut to ``width`` characters.
    """
    return F.when(line2.isNull(), F.concat(F.lit("-"), line3)).otherwise(
        F.substring(F.concat_ws("-", line2, line3), 1, width)
    )


def merge_lines(
    df: DataFrame, target: str, other: str, width: int = ADDRESS_LINE_LENGTH
) -> DataFrame:
    """Rewrite ``target`` as the merge of ``target`` and ``other`` (see ``merged_lines``)."""
    t = resolve(df, target)
    return replace_columns(df, {t: merged_lines(quoted(t), quoted(resolve(df, other)), width)})


def render_text(c: Column, data_type: str) -> Column:
    """Render a value as report text: NULL stays NULL, decimals plain, dates yyyy-MM-dd.

    Floating-point values are normalised so that ``-0.0`` renders as ``0.0``,
    matching how Spark compares them.
    """
    if data_type in ("double", "float"):
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    if data_type.startswith("map"):
        raise TypeError("map columns cannot be compared")
    if data_type.startswith(("struct", "array")):
        return F.to_json(c)
    if data_type == "binary":
        return F.hex(c)
    return c.cast("string")
