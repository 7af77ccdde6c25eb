"""Salted joins for hot keys.

One owner can hold a large share of all accounts. A join on the owner's number
then sends that share of the rows to a single task. AQE can split a skewed
join only when the join sits alone between two shuffles, which the rule chains
do not guarantee. So the joins that meet hot keys salt them explicitly:

1. ``hot_values`` finds the key values carried by at least ``share`` of the
   rows (and at least ``min_rows`` rows). There can be at most ``1 / share``
   such values, so the set is small by construction and safe to broadcast.
   Each comes with the number of salts that its row count calls for, one for
   every ``min_rows`` rows.
2. ``salted_left_join`` gives each left row of a hot key one of its salts from
   a hash of the row (deterministic, so a retried task rebuilds the same
   rows), and replicates only the right rows of hot keys once per salt. Rows
   of other keys keep salt 0. The join then runs on ``(key, salt)``, so a hot
   key is spread over as many tasks as it has salts. Rows without a key match
   nothing; their salt is the hash itself, which spreads them over all tasks.

Results equal those of the plain left join, row for row.

``grid_join`` is for keys that may be hot on both sides, where every pair of rows is
wanted: it cuts both sides of such a key into parts, and each task pairs one part of
either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import helper_name, quoted

# A key carrying at least this share of the rows is hot (so at most 10,000 keys are hot).
HOT_SHARE = 1e-4

# Rows of one key that a task takes; keys with more are spread over several tasks.
MIN_HOT_ROWS = 1_000_000


def hot_values(df: DataFrame, key: Column, share: float = HOT_SHARE, min_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Non-NULL values of ``key`` carried by at least ``share`` of the rows and ``min_rows`` rows.

    Columns ``value`` and ``salts``; at most ``1 / share`` rows. The row total is
    a scalar subquery over the same per-value counts, so the plan stays lazy.
    """
    counts = df.where(key.isNotNull()).groupBy(key.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return hot_from_counts(counts, share, min_rows)


def hot_from_counts(counts: DataFrame, share: float = HOT_SHARE, min_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Hot values from per-value row counts ``(value, n)`` of non-NULL values (see ``hot_values``)."""
    total = counts.select(F.sum("n")).scalar()
    threshold = F.greatest(total * F.lit(share), F.lit(min_rows))
    return counts.where(F.col("n") >= threshold).select("value", F.ceil(F.col("n") / min_rows).alias("salts"))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: DataFrame,
    spread_by: list[str] | None = None,
    salt_column: str | None = None,
) -> DataFrame:
    """``left`` left-joined to ``right`` on ``left_key == right_key``, hot keys spread over several tasks.

    ``hot`` lists the hot key values and their salts (see ``hot_values``); it is
    broadcast, which its construction bounds in size. The salt of a left row
    is a hash of ``spread_by`` (all left columns by default); naming a column
    that varies within a key, such as the row's own id, keeps the other
    columns free for Spark to prune. Returns all columns of both sides, as the
    plain join would.

    With ``salt_column`` the salt is kept in the output under that name, and a
    left side that already carries it (from an earlier salted join on the same
    key and hot set) is joined on it as it is: its rows are then
    already partitioned for this join, and only ``right`` is shuffled.
    """
    hv, hn = helper_name(left, "hot"), helper_name(left, "salts")
    ls = salt_column or helper_name(left, "salt")
    rs = helper_name(right, "rsalt")
    hot_list = F.broadcast(hot.select(F.col("value").alias(hv), F.col("salts").alias(hn)))
    if salt_column and salt_column in left.columns:
        salted_left = left
    else:
        row_hash = F.xxhash64(*[quoted(c) for c in (spread_by or left.columns)])
        salted_left = (
            left.join(hot_list, quoted(left_key) == F.col(hv), "left")
            .withColumn(
                ls,
                F.when(quoted(left_key).isNull(), row_hash)
                .when(F.col(hv).isNotNull(), F.pmod(row_hash, F.col(hn)))
                .otherwise(F.lit(0)),
            )
            .drop(hv, hn)
        )
    replicas = F.when(
        F.col(hv).isNotNull(), F.sequence(F.lit(0).cast("long"), F.col(hn) - 1)
    ).otherwise(F.array(F.lit(0).cast("long")))
    salted_right = (
        right.join(hot_list, quoted(right_key) == F.col(hv), "left")
        .withColumn(rs, F.explode(replicas))
        .drop(hv, hn)
    )
    cond = (quoted(left_key) == quoted(right_key)) & (F.col(ls) == F.col(rs))
    # Without hot keys Spark would judge the right side by its compressed file, and broadcast far more.
    joined = salted_left.join(salted_right.hint("merge"), cond, "left").drop(rs)
    return joined if salt_column else joined.drop(ls)


def grid_join(
    left: DataFrame, right: DataFrame, key: str, share: float = HOT_SHARE, part_rows: int = 10_000
) -> DataFrame:
    """All pairs of rows that are equal in the column ``key``, hot keys spread over several tasks on both sides.

    A key with at least ``share`` of a side's rows, and more than ``part_rows`` of them, is cut into
    parts of about that many rows there; each part meets every part of the other side.
    """
    parts_l, parts_r = (hot_values(df, quoted(key), share, part_rows).withColumnRenamed("salts", n) for df, n in ((left, "__parts_l"), (right, "__parts_r")))
    # At most 1/share keys are hot on each side, so the list is small by construction.
    hot = F.broadcast(parts_l.join(parts_r, "value", "full").withColumnRenamed("value", key))
    cut = [F.coalesce(n, F.lit(1)).cast("long") for n in ("__parts_l", "__parts_r")]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        part = F.pmod(F.xxhash64(*[quoted(c) for c in df.columns]), cut[own])
        met = F.explode(F.sequence(F.lit(0).cast("long"), cut[1 - own] - 1))
        names = ("__l", "__r") if own == 0 else ("__r", "__l")
        return df.join(hot, key, "left").withColumn(names[0], part).withColumn(names[1], met).drop("__parts_l", "__parts_r")

    return dealt(left, 0).join(dealt(right, 1), [key, "__l", "__r"]).drop("__l", "__r")
