"""Deletion of passages that repeat earlier ones, line by line.

Every line gets an id, its hash, so that a text is a sequence of line ids. Prefix
doubling names the runs that begin at each line: a run of 2k lines by the names of its
two halves. Suffixes whose first RUN lines have one name form an interval of the suffix
array with a common prefix of at least that length; names that occur once are dropped.
Adjacent suffixes that lie in such intervals join to maximal repeated runs. The earliest
suffix of an interval keeps its lines, and the others lose theirs. Names are hashes, not
ranks, as only equality counts: a doubling step then needs no sorting across the cluster,
and can be taken within the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.session import new_run_folder
from cutover.sources.sinks import staged

#: Doublings of one line, and so the lines of the runs that are compared.
DOUBLINGS = 2
RUN = 2**DOUBLINGS
#: A repeated passage is deleted if its whole lines have at least so many characters, some twenty words.
LEAST = 120
#: What ends a line: a line feed, a full stop of unspaced scripts, the space before a sentence, and, about every fifth time,
#: the space between words by the letters that meet there. So copies of a passage have the same lines, wherever it is cut out.
END = r"[\s。！？](?:(?<=[\n。！？])|(?=\p{Lu})|(?<=[sdeo]\s)(?=[a-m]))"


def _document(key: str, text: str) -> Column:
    """What identifies a document, also if its key is NULL or not unique."""
    return F.xxhash64(key, text)


def _with_runs(lines: DataFrame) -> DataFrame:
    """Each document's array ``ids`` of line ids replaced by the names of the runs of RUN lines, as ``names``."""
    names, width = F.col("ids"), 1
    for _ in range(DOUBLINGS):
        later = F.slice(names, F.lit(1 + width), F.greatest(F.size(names) - width, F.lit(0)))
        lines = lines.withColumn("names", F.zip_with(F.slice(names, F.lit(1), F.size(later)), later, lambda a, b: F.xxhash64(a, b)))
        names, width = F.col("names"), 2 * width
    return lines.drop("ids")


def repeated_stretches(documents: DataFrame, key: str, text: str, least: int = LEAST) -> DataFrame:
    """What to delete: stretches of characters per document, as ``_doc`` and an array ``_gone`` of (start, size)."""
    spark = documents.sparkSession
    texts = documents.where(F.col(text) != "").select(_document(key, text).alias("doc"), F.col(key).alias("key"), F.split(text, END).alias("lines"))
    read = texts.select(
        "doc",
        "key",
        F.transform("lines", lambda line: F.xxhash64(F.btrim(line, F.lit(" \r\t")))).alias("ids"),
        F.transform("lines", lambda line: F.char_length(line) + 1).alias("sizes"),
    )
    # Texts are split once; what is read again are names and sizes.
    lines = staged(new_run_folder(spark, "lines"))(_with_runs(read))
    suffixes = lines.select("doc", "key", F.posexplode("names").alias("at", "name"))
    shared = suffixes.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    held = staged(new_run_folder(spark, "suffixes"))(suffixes.join(shared, "name", "left_semi"))
    first = held.groupBy("name").agg(F.min(F.struct("key", "doc", "at")).alias("first"))
    own = F.col("first.doc") == F.col("doc")
    role = held.join(first, "name").select("doc", "at", own.alias("own"), F.when(own & (F.col("first.at") == F.col("at")), F.col("at")).alias("kept"))
    # What repeats within its document leaves alone the lines of first occurrences around it, so that these stay whole.
    in_order = Window.partitionBy("doc").orderBy("at")
    before = F.last("kept", True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("kept", True).over(in_order.rowsBetween(1, RUN))
    last = F.col("at") + RUN - 1
    gone = (
        role.withColumns({"before": before, "after": after})
        .where("kept IS NULL")
        .select(
            "doc",
            F.when(F.col("own"), F.greatest("at", F.col("before") + RUN)).otherwise(F.col("at")).alias("from"),
            F.when(F.col("own"), F.least(last, F.col("after") - 1)).otherwise(last).alias("to"),
        )
        .where("from <= to")
    )
    by_start = Window.partitionBy("doc").orderBy("from", "to")
    reached = F.max("to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        gone.withColumn("new", F.coalesce(F.col("from") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "stretch")
        .agg(F.min("from").alias("from"), (F.max("to") - F.min("from") + 1).alias("n"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("from", "n"))).alias("found"))
    )

    def total(sizes: Column) -> Column:
        return F.aggregate(sizes, F.lit(0), lambda n, size: n + size)

    def characters(found: Column) -> Column:
        start = total(F.slice("sizes", F.lit(1), found["from"]))
        return F.struct(start.alias("start"), total(F.slice("sizes", found["from"] + 1, found["n"])).alias("size"), found["n"].alias("lines"))

    sized = lines.select("doc", "sizes").join(stretches, "doc").dropDuplicates(["doc"])
    gone = sized.select(F.col("doc").alias("_doc"), F.filter(F.transform("found", characters), lambda x: x["size"] >= least).alias("_gone"))
    return staged(new_run_folder(spark, "stretches"))(gone.where(F.size("_gone") > 0))


def without_repeats(documents: DataFrame, key: str, text: str, least: int = LEAST) -> DataFrame:
    """The documents without the lines of passages that occur earlier, in order of the key.

    A passage is a run of adjacent lines, at least RUN of them, with ``least`` characters or
    more; its first occurrence stays whole, also within one document. All rows and columns stay, with
    what is left of ``text``: possibly nothing, and NULL stays NULL. A column
    ``deleted_lines`` is added (replaced, if there is one). Rows equal in key and
    text count as one document; NULL keys come first.
    """
    gone = repeated_stretches(documents, key, text, least)
    taken = set(documents.columns)
    names = {}
    for name in ("_doc", "_gone"):
        names[name] = name
        while names[name] in taken:
            names[name] += "_"
    gone = gone.select(*[F.col(name).alias(free) for name, free in names.items()])
    doc, cut = names.values()
    joined = documents.withColumn(doc, _document(key, text)).join(gone, doc, "left")
    # What is left lies between the end of one stretch and the start of the next.
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda x: x["start"] + x["size"]))
    ends = F.concat(F.transform(cut, lambda x: x["start"]), F.array(F.char_length(text)))
    left = F.array_join(F.zip_with(starts, ends, lambda start, end: F.substring(F.col(text), start + 1, end - start)), "")
    count = F.aggregate(cut, F.lit(0).cast("long"), lambda n, x: n + x["lines"])
    return joined.withColumns(
        {"deleted_lines": F.coalesce(count, F.lit(0).cast("long")), text: F.when(F.col(cut).isNull(), F.col(text)).otherwise(left)}
    ).drop(doc, cut)
