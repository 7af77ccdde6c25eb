"""Repeated values and duplicate resolution.

Duplicates are found by counting non-NULL key values and joining the repeated
ones back, not by a window: a window would send every row of a hot value (or
all NULL keys) to one task and buffer it there. The count is a partial
(map-side) aggregation; hot values and NULL keys are settled without the join
back (see ``flag_repeated``), so no partition of the join holds more than a
bounded number of rows per key. The input is read once for the rows and once per key
for the counts; jobs that write their output can stage the input first (see
``cutover.plans.customer``) so those reads are cheap scans.

No row is ever removed, and every member of a duplicate group is changed,
the first included.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import helper_name, quoted, replace_columns, resolve
from cutover.operators.skew import HOT_SHARE, MIN_HOT_ROWS, hot_from_counts


def repeated_values(df: DataFrame, key: Column, alias: str, min_rows: int = 2, count_name: str = "rows") -> DataFrame:
    """Values of ``key`` carried by at least ``min_rows`` rows, with their row count.

    NULL forms a group of its own; filter it out beforehand if it must not count.
    """
    return (
        df.groupBy(key.alias(alias))
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= min_rows)
    )


def flag_repeated(
    df: DataFrame,
    keys: Mapping[str, Column],
    min_rows: int = 2,
    hot_share: float = HOT_SHARE,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Append one boolean column per entry of ``keys``.

    ``keys`` maps a flag name to a key expression over ``df``. The flag is True
    when the row's key is not NULL and occurs in at least ``min_rows`` rows
    (repeated rows count). Each key is counted with its own partial
    aggregation and joined back.

    The join back is kept free of skew. Values carried by at least
    ``hot_share`` of the rows (and ``min_hot_rows`` rows) are repeated by
    definition; there are at most ``1 / hot_share`` of them, so they are
    broadcast and their rows are flagged without the join. Rows with such a
    value or a NULL key take a join key that can match nothing, spread by a
    hash of the row, instead of all landing in one partition.
    """
    out = df
    row_hash = F.xxhash64(*[quoted(c) for c in df.columns]).cast("string")
    for i, name in enumerate(keys):
        key = keys[name].cast("string")
        hv, jt, jv = helper_name(out, f"hot{i}"), helper_name(out, f"jt{i}"), helper_name(out, f"jv{i}")
        rt, rv = helper_name(out, f"rt{i}"), helper_name(out, f"rv{i}")
        counts = df.select(key.alias("value")).where(F.col("value").isNotNull()).groupBy("value").agg(
            F.count(F.lit(1)).alias("n")
        )
        hot = hot_from_counts(counts, hot_share, max(min_hot_rows, min_rows))
        repeated = counts.where(F.col("n") >= min_rows).select(
            F.lit(0).alias(rt), F.col("value").alias(rv), F.lit(True).alias(name)
        )
        marked = out.join(F.broadcast(hot.select(F.col("value").alias(hv))), key == F.col(hv), "left")
        settled = key.isNull() | F.col(hv).isNotNull()
        marked = marked.withColumns(
            {
                jt: F.when(settled, F.lit(1)).otherwise(F.lit(0)),
                jv: F.when(settled, row_hash).otherwise(key),
            }
        )
        joined = marked.join(repeated, (F.col(jt) == F.col(rt)) & (F.col(jv) == F.col(rv)), "left")
        out = joined.withColumn(name, F.col(hv).isNotNull() | F.coalesce(F.col(name), F.lit(False))).drop(
            hv, jt, jv, rt, rv
        )
    return out


def id_key(name: Column, value: Column, separator: str | None = None) -> Column:
    """Identity key of a (document name, value) pair; NULL when either part is NULL.

    With no separator the parts are simply concatenated, so ('AB','C') and
    ('A','BC') share a key.
    """
    if separator is None:
        return F.concat(name, value)
    return F.concat(name, F.lit(separator), value)


def disambiguate(df: DataFrame, column: str, key: str, width: int = 10, separator: str = "_") -> DataFrame:
    """Make repeated values of ``column`` distinct: first ``width`` characters, separator, ``key``.

    Unique and NULL values stay. A NULL ``key`` gives just the prefix. The
    result is not re-checked, so a generated value can equal an existing one.
    """
    c, k = resolve(df, column), resolve(df, key)
    flag = helper_name(df, "dup")
    flagged = flag_repeated(df, {flag: quoted(c)})
    new = F.when(F.col(flag), F.concat_ws(separator, F.substring(quoted(c), 1, width), quoted(k))).otherwise(
        quoted(c)
    )
    return replace_columns(flagged, {c: new}).drop(flag)


def null_duplicates(df: DataFrame, columns: list[str], key: Column) -> DataFrame:
    """Set ``columns`` to NULL on every row whose non-NULL ``key`` is repeated."""
    flag = helper_name(df, "dup")
    flagged = flag_repeated(df, {flag: key})
    cols = [resolve(df, c) for c in columns]
    out = replace_columns(flagged, {c: F.when(~F.col(flag), quoted(c)) for c in cols})
    return out.drop(flag)


def duplicate_flag(df: DataFrame, key: Column, flag: str, yes: str = "YES", no: str = "NO") -> DataFrame:
    """Append ``flag`` = ``yes`` when the non-NULL ``key`` is repeated, else ``no``."""
    h = helper_name(df, "dup")
    flagged = flag_repeated(df, {h: key})
    return flagged.withColumn(flag, F.when(F.col(h), F.lit(yes)).otherwise(F.lit(no))).drop(h)
