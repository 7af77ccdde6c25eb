"""What became of keys: one outcome per target key, and from these one per source record.

Every list of keys, however long, is tagged with what it says and all are aggregated
together by key, so a key costs one row after the map-side combine and no join meets a
hot key. Outcomes are ordered; where several hold, the first one counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import quoted


def key_flags(lists: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per non-NULL key of any list, ``(table, key column)`` each, with a boolean for every list that has it."""
    tagged = None
    for name, (table, key) in lists.items():
        part = table.select(quoted(key).alias("key_value"), F.lit(name).alias("__list"))
        tagged = part if tagged is None else tagged.unionByName(part)
    flags = [F.bool_or(F.col("__list") == name).alias(name) for name in lists]
    return tagged.where(F.col("key_value").isNotNull()).groupBy("key_value").agg(*flags)


def first_outcome(outcomes: Mapping[str, Column], otherwise: str) -> Column:
    """The name of the first condition that holds."""
    chosen = None
    for name, condition in outcomes.items():
        chosen = F.when(condition, name) if chosen is None else chosen.when(condition, name)
    return chosen.otherwise(otherwise)


def by_source(sources: DataFrame, targets: DataFrame, outcomes: DataFrame, order: list[str], missing: str, unexpected: str) -> DataFrame:
    """The outcome of every source key: ``source_key, source_rows, disposition``.

    ``sources (source_key)`` has a row per source record; NULL is one key. ``targets
    (source_key, key_value)`` says under which target keys a source record is expected, and
    ``outcomes (key_value, outcome)`` what became of those. Of several outcomes the first in
    ``order`` counts. A target key without one is ``missing``, a source key without targets ``unexpected``.
    """
    ranks = F.array_position(F.array(*[F.lit(o) for o in order]), F.coalesce("outcome", F.lit(missing)))
    # Outcomes grow with the target, and Spark underrates their size, so they may not be broadcast.
    expected = targets.distinct().join(outcomes.hint("merge"), "key_value", "left").select("source_key", ranks.alias("rank"))
    tagged = sources.select("source_key", F.lit(None).cast("long").alias("rank"), F.lit(1).alias("n")).unionByName(
        expected.select("source_key", "rank", F.lit(0).alias("n"))
    )
    best = tagged.groupBy("source_key").agg(F.sum("n").alias("source_rows"), F.min("rank").alias("rank")).where("source_rows > 0")
    names = F.array(*[F.lit(o) for o in order])
    return best.select(
        "source_key", "source_rows", F.when(F.col("rank").isNull(), unexpected).otherwise(F.get(names, F.col("rank").cast("int") - 1)).alias("disposition")
    )
