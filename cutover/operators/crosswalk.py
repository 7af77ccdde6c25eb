"""Crosswalk analysis: conflicting targets, chains of links, and re-keying along them.

A crosswalk maps a legacy customer number to a target number. Written by hand,
it can map one source to several targets, and a target can itself be a mapped
source, forming chains and cycles. ``resolve_chains`` finds where every source's
chain ends by pointer doubling: each round, a walk takes over the steps of the
number that it has reached, so chains of any length take about ``log2(length)``
rounds. Walks that have ended are written once and then only looked up. Walks are
endless, and so lead into a cycle, once a round ends none of them. Every round is
checkpointed, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.columns import quoted, resolve
from cutover.operators.quality import conflicting_targets
from cutover.session import work_root

RESOLVED = "RESOLVED"
CONFLICT = "CONFLICT"
CYCLE = "CYCLE"


def crosswalk_conflicts(crosswalk: DataFrame, source: str = "source_customer", dest: str = "dest_customer") -> DataFrame:
    """Sources mapped to two or more distinct targets (NULL counting as one)."""
    return conflicting_targets(crosswalk, [source], dest)


def resolve_chains(crosswalk: DataFrame, source: str = "source_customer", dest: str = "dest_customer") -> DataFrame:
    """Follow links from every distinct non-NULL source to its final number.

    Links are the distinct ``(source, dest)`` pairs with both parts set. From
    the current number: no link gives ``RESOLVED`` with that number; two or more
    give ``CONFLICT``; a single link to a number already visited on this walk
    (start included) gives ``CYCLE``; otherwise the walk follows it. ``hops``
    counts links followed.
    """
    work_root(crosswalk.sparkSession)
    s, d = quoted(resolve(crosswalk, source)), quoted(resolve(crosswalk, dest))
    # Distinct targets are one, several or none exactly if the lowest and the highest are equal, differ or are NULL.
    sources = (
        crosswalk.where(s.isNotNull())
        .groupBy(s.alias("node"))
        .agg(F.min(d).alias("next"), (F.min(d) != F.max(d)).alias("several"))
        .checkpoint()
    )
    ended, endless = _ends(sources.where("next IS NOT NULL AND NOT several").select("node", "next"))
    torn = sources.where("several").select(F.col("node").alias("end"), F.lit(True).alias("several"))
    walked = ended.join(torn, "end", "left").select("node", "end", "hops", F.coalesce("several", F.lit(False)).alias("several"))
    still = sources.where("next IS NULL OR several").select(
        "node", F.col("node").alias("end"), F.lit(0).cast("long").alias("hops"), F.coalesce("several", F.lit(False)).alias("several")
    )
    found = walked.unionByName(still).select(
        "node",
        F.when(~F.col("several"), F.col("end")).alias("final"),
        "hops",
        F.when(F.col("several"), CONFLICT).otherwise(RESOLVED).alias("status"),
    )
    if endless is not None:
        cycles = _cycle_hops(endless).select("node", F.lit(None).cast("string").alias("final"), "hops", F.lit(CYCLE).alias("status"))
        found = found.unionByName(cycles)
    return found.select(
        F.col("node").alias(source), F.col("final").alias("final_customer"), F.col("hops").cast("int").alias("hops"), "status"
    )


def _ends(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Where the walk from each node of ``links (node, next)`` ends, and the links of the nodes whose walk doesn't.

    Each node has one link. A walk ends at the first number that is no node, after ``hops`` links.
    """
    nodes = links.select(F.col("node").alias("known"), F.lit(True).alias("open"))
    walks = (
        links.join(nodes, F.col("next") == F.col("known"), "left")
        .select("node", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops"), F.coalesce("open", F.lit(False)).alias("open"))
        .checkpoint()
    )
    ended, going = walks.where("NOT open"), walks.where("open")
    while not going.isEmpty():
        ahead = ended.unionByName(going).select(
            F.col("node").alias("end"), F.col("end").alias("far"), F.col("hops").alias("more"), F.col("open").alias("further")
        )
        walks = going.drop("open").join(ahead, "end").select(
            "node", F.col("far").alias("end"), (F.col("hops") + F.col("more")).alias("hops"), F.col("further").alias("open")
        ).checkpoint()
        new = walks.where("NOT open")
        if new.isEmpty():
            return ended.drop("open"), links.join(going.select("node"), "node", "left_semi")
        ended, going = ended.unionByName(new), walks.where("open")
    return ended.drop("open"), None


def _cycle_hops(links: DataFrame) -> DataFrame:
    """Links that a walk follows, from each node of ``links``, before the next one would lead to a number seen before.

    All walks lead into cycles. After as many steps as there are nodes each stands on its cycle, which is
    named by its lowest number. A walk follows the links to its cycle, and all but one of the cycle's.
    """
    links = links.checkpoint()
    steps = links.select("node", F.col("next").alias("at"), F.least("node", "next").alias("lowest"))
    for _ in range(links.count().bit_length()):
        ahead = steps.select(F.col("node").alias("at"), F.col("at").alias("far"), F.col("lowest").alias("low"))
        steps = steps.join(ahead, "at").select("node", F.col("far").alias("at"), F.least("lowest", "low").alias("lowest")).checkpoint()
    on_cycle = steps.select(F.col("at").alias("node")).distinct().join(steps, "node").select("node", "lowest").checkpoint()
    lengths = on_cycle.groupBy("lowest").agg(F.count(F.lit(1)).alias("length"))
    sized = on_cycle.join(lengths, "lowest").select("node", (F.col("length") - 1).alias("around"))
    to_cycle, _ = _ends(links.join(on_cycle, "node", "left_anti"))
    tails = to_cycle.join(sized.withColumnRenamed("node", "end"), "end").select("node", (F.col("hops") + F.col("around")).alias("hops"))
    return tails.unionByName(sized.withColumnRenamed("around", "hops"))


def rekey_resolved(
    df: DataFrame,
    key: str,
    crosswalk: DataFrame,
    source: str = "source_customer",
    dest: str = "dest_customer",
) -> DataFrame:
    """Re-key to the final numbers of crosswalk chains; one row for each row of ``df``.

    The old number comes first, as ``source_customer``, then ``resolution`` (the
    status of its chain, NULL without one) and ``one_hop_differs``: whether following
    single links (see ``cutover.operators.lookup.rekey``) gives any row of that number
    another one. Cycles, conflicts and unmapped numbers keep the old number.
    """
    k = resolve(df, key)
    s, d = quoted(resolve(crosswalk, source)), quoted(resolve(crosswalk, dest))
    one_hop = F.coalesce(d, s)
    hops = crosswalk.where(s.isNotNull()).groupBy(s.alias("__old")).agg(F.min(one_hop).alias("__low"), F.max(one_hop).alias("__high"))
    final = resolve_chains(crosswalk, source, dest).select(
        F.col(source).alias("__old"), F.col("status").alias("__status"), F.coalesce("final_customer", source).alias("__new")
    )
    mapped = final.join(hops, "__old").withColumn("__differs", (F.col("__low") != F.col("__new")) | (F.col("__high") != F.col("__new")))
    joined = df.join(mapped, quoted(k) == F.col("__old"), "left")
    return joined.select(
        quoted(k).alias("source_customer"),
        F.col("__status").alias("resolution"),
        F.coalesce("__differs", F.lit(False)).alias("one_hop_differs"),
        *[F.coalesce("__new", quoted(c)).alias(c) if c == k else quoted(c) for c in df.columns],
    )
