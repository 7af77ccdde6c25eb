"""Key-based splits of a merged table by the system each row came from.

A merged target table holds rows that existed before the cutover and rows the
migration added. A key list (the pre-cutover snapshot, or the migration's
upload log) decides the origin of each row. The split is one left join of the
merged table to the *distinct* keys, so repeats in the list never multiply
rows and the two origins are disjoint and exhaustive. NULL keys never match.

The key list grows with the data, so the join is a merge: Spark judges the list by
its compressed file and would broadcast one that takes many times that in the
driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import helper_name, quoted, resolve

PRE_EXISTING = "data1"
MIGRATED = "data2"


def mark_membership(df: DataFrame, key: str, keys: DataFrame, flag: str, key_column: str | None = None) -> DataFrame:
    """Append boolean ``flag``: True when the row's key is in ``keys``.

    ``keys`` is a one-column list (``key_column`` names it when it has more).
    NULL keys on either side never match, so a NULL key gives False.
    """
    k = resolve(df, key)
    kc = key_column or keys.columns[0]
    h = helper_name(df, "key")
    distinct_keys = (
        keys.where(quoted(kc).isNotNull()).select(quoted(kc).alias(h)).distinct().withColumn(flag, F.lit(True))
    )
    joined = df.join(distinct_keys.hint("merge"), quoted(k) == F.col(h), "left")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(h)


def tag_origin(
    df: DataFrame,
    key: str,
    keys: DataFrame,
    key_column: str | None = None,
    listed: str = PRE_EXISTING,
    unlisted: str = MIGRATED,
    origin: str = "origin",
) -> DataFrame:
    """Append ``origin``: ``listed`` when the key is in ``keys``, else ``unlisted``.

    With the pre-cutover key list the defaults apply (listed rows existed
    before). With an upload log, pass ``listed=MIGRATED, unlisted=PRE_EXISTING``.
    """
    h = helper_name(df, "listed")
    marked = mark_membership(df, key, keys, h, key_column)
    return marked.withColumn(origin, F.when(F.col(h), F.lit(listed)).otherwise(F.lit(unlisted))).drop(h)


def split_by_baseline(df: DataFrame, key: str, baseline: DataFrame, key_column: str | None = None) -> DataFrame:
    """Rows whose key existed before the cutover are 'data1'; all others (NULL keys too) 'data2'."""
    return tag_origin(df, key, baseline, key_column, PRE_EXISTING, MIGRATED)


def split_by_upload(df: DataFrame, key: str, uploads: DataFrame, key_column: str | None = None) -> DataFrame:
    """Rows whose key was uploaded are 'data2'; all others (NULL keys too) 'data1'."""
    return tag_origin(df, key, uploads, key_column, MIGRATED, PRE_EXISTING)


def split_by_two_lists(
    df: DataFrame,
    key: str,
    baseline: DataFrame,
    mapped: DataFrame,
    baseline_flag: str = "in_baseline",
    mapped_flag: str = "in_crosswalk",
) -> DataFrame:
    """Classify rows by two independent key lists; a row may match both or neither."""
    return mark_membership(mark_membership(df, key, baseline, baseline_flag), key, mapped, mapped_flag)


def origin_rows(split: DataFrame, origin_value: str, origin: str = "origin") -> DataFrame:
    """The rows of one origin, without the origin column."""
    return split.where(F.col(origin) == origin_value).drop(origin)
