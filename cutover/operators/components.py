"""Connected groups of nodes, from a list of links.

Each node joins the neighbour that comes first in an order drawn anew each round, and
the links are then drawn between the joined nodes. A round leaves only part of the nodes
and links, even of long chains, so all rounds together move little more than the first. A
group tied by something shared, such as a document, is best given as links to one node for
the shared thing, as the links then grow with its members and not with their pairs. Every
round is written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.session import new_run_folder


def _kept(rows: DataFrame) -> DataFrame:
    path = new_run_folder(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """Nodes of ``links (one, other)`` with the ``label`` of their group, which is its lowest node."""
    ends = F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    edges = _kept(links.where("one IS NOT NULL AND other IS NOT NULL").select(*ends).distinct())
    rounds = []
    while not rounds or not edges.isEmpty():
        place = lambda node: F.struct(F.xxhash64(F.lit(len(rounds)), node).alias("place"), F.col(node).alias("node"))
        both = edges.union(edges.select("other", "one"))
        first = both.groupBy("one").agg(F.min(place("other")).alias("near")).select(F.col("one").alias("node"), "near")
        joined = _kept(first.select("node", F.least(place("node"), "near")["node"].alias("joined")))
        rounds.append(joined)
        for end in ("one", "other"):
            edges = edges.hint("merge").join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("joined", end)
        edges = _kept(edges.where("one != other").select(*ends).distinct())
    groups = rounds.pop()
    while rounds:
        later = groups.select(F.col("node").alias("joined"), F.col("joined").alias("last"))
        groups = rounds.pop().hint("merge").join(later, "joined", "left").select("node", F.coalesce("last", "joined").alias("joined"))
    groups = _kept(groups)
    lowest = groups.groupBy("joined").agg(F.min("node").alias("label"))
    return groups.hint("merge").join(lowest, "joined").select("node", "label")
