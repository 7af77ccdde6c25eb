"""Mixing of sources to target weights, down a tree such as domain, language and source.

A budget of tokens is split among the children of each node by their weights. A
child that has too little, even when repeated, passes its shortage on to its
siblings; only what a whole branch lacks reaches the branches next to it. Each leaf then
takes its documents in seeded order: whole epochs first, and a prefix of one more.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.session import work_root

#: A document is taken at most so many times.
EPOCHS = 3
#: A leaf's order is cut into so many parts to find where its prefix ends.
PARTS = 4096
#: Leaf tables of at most so many rows are sent to every executor.
SMALL = 50_000


def _filled(nodes: DataFrame, parent: list[str], child: str) -> DataFrame:
    """Split each parent's ``budget`` among its children by weight, none getting more than its ``room``.

    In order of room per weight, the level that remains per weight once the
    children before are full is highest at the child where filling stops.
    """
    # A weight of 0 leaves a child out: it has no room then, and no part in the level.
    nodes = nodes.withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0))
    order = Window.partitionBy(*parent, "budget").orderBy(F.coalesce(F.try_divide("room", "weight"), F.lit(0.0)), child)
    before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy(*parent, "budget"))
    return nodes.withColumn("level", F.coalesce(F.try_divide(F.col("budget") - before, rest), F.lit(0.0))).withColumn(
        "budget", F.greatest(F.least("room", F.col("weight") * level), F.lit(0.0))
    )


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], total: float | None) -> DataFrame:
    """The tokens that each leaf (levels and its ``tokens``) shall give; their sum is ``total`` where there is enough."""
    levels = list(levels)
    budgets = leaves.agg((F.sum("tokens") if total is None else F.lit(total)).cast("double").alias("budget"))
    done: list[str] = []
    for level, wanted in zip(levels, weights, strict=True):
        path = [*done, level]
        weight = F.lit(1.0)
        for value, w in wanted.items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * EPOCHS).cast("double").alias("room")).withColumn("weight", weight)
        above = nodes.join(budgets, done) if done else nodes.crossJoin(F.broadcast(budgets))
        budgets = _filled(above, done, level).select(*path, "budget")
        done = path
    return budgets


def mix(
    documents: DataFrame,
    key: str,
    tokens: Column,
    levels: Mapping[str, Column],
    weights: Sequence[Mapping[str, float]],
    total: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``: how often each document is taken so that the mixture has the target weights.

    ``levels`` names the tree's levels from the top; ``weights`` gives, level by
    level, the weights of values (1 for others). ``total`` tokens are wanted, by
    default as many as there are. A NULL level is a branch of its own, named
    ``(none)``; NULL counts of tokens are 0, and a document without tokens is taken as often as
    its leaf has whole epochs. Rows equal in key and leaf are taken alike. A column called ``copies`` is replaced.
    """
    names = [f"_level{k}" for k in range(len(levels))]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)
    rows = documents.withColumns(
        {n: F.coalesce(c.cast("string"), F.lit("(none)")) for n, c in zip(names, levels.values(), strict=True)}
        | {"_tokens": F.coalesce(tokens, F.lit(0)).cast("long"), "_place": place, "_part": F.shiftright(place, 51).cast("int")}
    )
    narrow = rows.select(*names, "_tokens", "_place", "_part")
    parts = narrow.groupBy(*names, "_part").agg(F.sum("_tokens").alias("tokens"))
    leaves = parts.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, names, weights, total).join(leaves, names)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    wanted = budgets.select(*names, epochs.alias("_epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("_rest"))
    # The part of a leaf's order in which its prefix ends, then the place in that part.
    so_far = Window.partitionBy(*names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ending = (
        parts.withColumn("_before", F.coalesce(F.sum("tokens").over(so_far), F.lit(0)))
        .join(wanted, names)
        .where((F.col("_before") < F.col("_rest")) & (F.col("_rest") <= F.col("_before") + F.col("tokens")))
        .select(*names, "_part", "_before", "_rest")
    )
    within = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, -1)
    last = (
        narrow.join(_small(ending), [*names, "_part"])
        .withColumn("_sum", F.col("_before") + F.coalesce(F.sum("_tokens").over(within), F.lit(0)))
        .where(F.col("_sum") < F.col("_rest"))
        .groupBy(*names)
        .agg(F.max("_place").alias("_last"))
    )
    taken = wanted.join(last, names, "left").select(*names, "_epochs", F.coalesce("_last", F.lit(-1)).alias("_last"))
    copies = F.col("_epochs") + (F.col("_place") <= F.col("_last")).cast("int")
    return rows.join(_small(taken), names).withColumn("copies", copies).drop(*names, "_tokens", "_place", "_part", "_epochs", "_last")


def _small(leaves: DataFrame) -> DataFrame:
    """A table of leaves, written once, and sent to every executor if it has at most SMALL rows."""
    work_root(leaves.sparkSession)
    leaves = leaves.checkpoint()
    return F.broadcast(leaves) if leaves.count() <= SMALL else leaves
