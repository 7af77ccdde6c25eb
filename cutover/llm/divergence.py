"""How far the sources of a corpus diverge from each other in the words that they use.

Terms are counted once per group, a source within a domain such as a language. The
comparison of all groups over all terms is a cube (group, group, term). It is cut into
cells of a block of groups, another one and a block of terms; each cell is a task that
gets copies of its two slices of the counts, and sums what the pairs of its groups
diverge by over its terms. The sums of a pair's cells are then added along the term axis.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.llm.words import term_splitter
from cutover.session import new_run_folder
from cutover.sources.sinks import staged

#: A cell of the cube takes about so many groups on either side, and so many terms.
GROUPS, TERMS = 64, 4096
#: Counts that a task holds before it passes them on.
HELD = 1_000_000


def _counted(documents: DataFrame) -> DataFrame:
    """Per group and term: occurrences and documents, in parts. Each group also has a part without a term."""
    terms_of = term_splitter(digits=False)

    def part(group: tuple[str, str], found: tuple[Counter, Counter]) -> pa.RecordBatch:
        n, docs = found
        size = len(n) + 1
        columns = [
            *(pa.repeat(name, size) for name in group),
            pa.array([None, *n], pa.binary()).cast(pa.string()),
            pa.array([0, *n.values()], pa.int64()),
            pa.array([0, *map(docs.__getitem__, n)], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["domain", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for domain, source, text in zip(batch["domain"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
                n, docs = held.setdefault((domain, source), (Counter(), Counter()))
                terms = terms_of(text.as_py())
                size -= len(n)
                n.update(terms)
                docs.update(set(terms))
                size += len(n)
                if size > HELD:
                    yield from (part(*item) for item in held.items())
                    held, size = {}, 0
        yield from (part(*item) for item in held.items())

    return documents.mapInArrow(count, "domain string, source string, term string, n long, docs long")


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share of a group's terms, in billionths."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20, 0)) * 1000000000BD) div cast({total} + 2 * {terms} as decimal(20, 0))")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _cell(rows: pa.Table) -> pa.Table:
    """What each pair of groups of a cell diverges by over the terms that any of its groups has."""
    names, group = np.unique(rows["source"].to_numpy(), return_inverse=True)
    share, absent = rows["share"].to_numpy(), rows["absent"].to_numpy()
    side, high = rows["side"].to_numpy(), rows["high"][0].as_py()
    has_term = rows["term"].is_valid().to_numpy()
    terms, term = np.unique(rows["term"].drop_null().to_numpy().astype(object), return_inverse=True)
    base, of = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    base[group], of[group] = absent, side
    table = np.repeat(base[:, None], len(terms), axis=1)
    table[group[has_term], term] = share[has_term]
    low = rows["low"][0].as_py()
    first, second, value = [], [], []
    for one in np.flatnonzero(of == low):
        others = np.flatnonzero(of == high)
        if low == high:
            others = others[others > one]
        apart = table[others] - table[one]
        first.append(np.full(len(others), one))
        second.append(others)
        value.append((apart * apart // (table[others] + table[one])).sum(axis=1))
    one, other = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (first, second))
    return pa.table(
        {
            "domain": pa.repeat(rows["domain"][0], len(one)),
            "one": pa.array(names[one], pa.string()),
            "other": pa.array(names[other], pa.string()),
            "value": pa.array(np.concatenate([np.zeros(0, np.int64), *value])),
            "terms": pa.repeat(pa.scalar(len(terms), pa.int64()), len(one)),
        }
    )


def source_divergence(documents: DataFrame, text: str, domain: str, source: str, least: int = 10, top: int = 10) -> DataFrame:
    """Compare the terms of every (``domain``, ``source``) group with those of the domain's other sources.

    Compared are the terms found in at least ``least`` documents of the domain.
    Each has a share p in every group, smoothed and in whole billionths, and two
    shares diverge by (p - q)**2 div (p + q). Rows have the columns domain, source,
    part, item, value and rank (from 1, by value, ties by item):

    * part ``pair``: item is another source of the domain, value the sum over all terms;
    * part ``term``: item is one of the ``top`` terms that the group uses more than its domain does.

    NULLs count as empty text, also as names. Groups without terms are compared too.
    Equal rows are documents of their own, and an empty table gives no rows.
    """
    blank = F.lit("")
    rows = documents.select(
        F.coalesce(F.col(domain).cast("string"), blank).alias("domain"),
        F.coalesce(F.col(source).cast("string"), blank).alias("source"),
        F.coalesce(F.col(text), blank).cast("binary").alias("text"),
    )
    by_term = Window.partitionBy("domain", "term")
    counts = (
        _counted(rows)
        .repartition("domain", "term")
        .groupBy("domain", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"in_domain": F.sum("n").over(by_term), "docs": F.sum("docs").over(by_term)})
        .where(F.col("term").isNull() | (F.col("docs") >= least))
        .drop("docs")
    )
    # The terms kept are read for sums, for pairs and for single terms.
    counts = staged(new_run_folder(documents.sparkSession, "term-counts"))(counts)
    groups = counts.groupBy("domain", "source").agg(F.sum("n").alias("total"))
    domains = counts.groupBy("domain").agg(
        F.sum("n").alias("domain_total"), F.countDistinct("term").alias("terms"), F.countDistinct("source").alias("sources")
    )
    sized = groups.join(domains, "domain").withColumn("absent", _share("0", "total", "terms").cast("long"))
    sized = sized.withColumn("absent", F.when(F.col("terms") > 0, F.col("absent")).otherwise(0))
    sized = staged(new_run_folder(documents.sparkSession, "groups"))(sized)
    shares = counts.where("term is not null").join(sized, ["domain", "source"]).withColumn("share", _share("n", "total", "terms"))

    def ranked(part: DataFrame, name: str) -> DataFrame:
        order = Window.partitionBy("domain", "source").orderBy(F.desc("value"), "item")
        return part.select("domain", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    usual = shares.withColumn("usual", _share("in_domain", "domain_total", "terms")).where("share > usual")
    single = usual.select("domain", "source", F.col("term").alias("item"), _gap("share", "usual").alias("value"))
    found = ranked(_pairs(shares, sized), "pair").unionByName(ranked(single, "term").where(F.col("rank") <= top))
    return found.select(F.col("domain").alias(domain), F.col("source").alias(source), "part", "item", "value", "rank")


def _pairs(shares: DataFrame, sized: DataFrame) -> DataFrame:
    """What every two sources of a domain diverge by over all its terms, in both directions."""
    group_blocks, term_blocks = f"cast(ceil(sources / {GROUPS}) as int)", f"greatest(1, cast(ceil(terms / {TERMS}) as int))"
    side = F.expr(f"pmod(xxhash64(source), {group_blocks})").cast("int").alias("side")
    columns = ["domain", "source", side, "absent", F.expr(group_blocks).alias("blocks")]
    # Every cell has to know all its groups, also those with none of its terms.
    slices = shares.select(*columns, "term", "share", F.expr(f"pmod(xxhash64(term), {term_blocks})").cast("int").alias("layer")).unionByName(
        sized.select(*columns, F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("share"), F.explode(F.expr(f"sequence(0, {term_blocks} - 1)")).alias("layer"))
    )
    copies = slices.withColumn("met", F.explode(F.expr("sequence(0, blocks - 1)")))
    cells = copies.select("*", F.least("side", "met").alias("low"), F.greatest("side", "met").alias("high")).drop("met", "blocks")
    parts = cells.groupBy("domain", "low", "high", "layer").applyInArrow(_cell, "domain string, one string, other string, value long, terms long")
    sums = parts.groupBy("domain", "one", "other").agg(F.sum("value").alias("value"), F.sum("terms").alias("seen"))
    # Terms that no group of a cell has diverge by the same amount each.
    for name in ("one", "other"):
        sums = sums.join(sized.select("domain", F.col("source").alias(name), F.col("absent").alias(f"absent_{name}"), F.col("terms").alias(f"terms_{name}")), ["domain", name])
    unseen = F.when(F.col("terms_one") > F.col("seen"), (F.col("terms_one") - F.col("seen")) * _gap("absent_one", "absent_other")).otherwise(0)
    whole = sums.select("domain", "one", "other", (F.col("value") + unseen).alias("value"))
    return whole.select("domain", F.col("one").alias("source"), F.col("other").alias("item"), "value").unionByName(
        whole.select("domain", F.col("other").alias("source"), F.col("one").alias("item"), "value")
    )
