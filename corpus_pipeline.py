"""From raw documents to token ids: a training corpus in five stages.

``run`` applies the stages to the table ``documents`` of a folder. Each stage is
written as Parquet to the shared work folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm import bpe, line_dedup, quality, queries, shingle_links
from cutover.session import new_run_folder


def _text_replaced(documents: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the lengths that fit the texts as they are now."""
    if "n_chars" in documents.columns:
        documents = documents.withColumn("n_chars", F.char_length("text").cast(like.schema["n_chars"].dataType))
    return documents.select(*like.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, learned from the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~queries.held_out("doc_id"))
    score = quality.scorer(spark, quality.fit(docs, labels, "doc_id", "text", "quality"))
    return docs.withColumn("_score", score("text")).where(F.col("_score") >= queries.LEAST_QUALITY).drop("_score")


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that occur in earlier documents; documents of which nothing is left go."""
    left = line_dedup.without_repeats(docs, "doc_id", "text")
    return _text_replaced(left.where((F.col("deleted_lines") == 0) | (F.trim("text") != "")), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that links of 80% common five-word shingles connect."""
    linked = shingle_links.linked_documents(docs.select("doc_id", "text"), "doc_id", "text", 5, 0.8)
    later = linked.where("component_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def target_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that lengths, languages and sources have their target weights."""
    mixed = queries.mixture(docs).where("copies > 0")
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    encode = bpe.encoder(spark, queries.byte_bpe())
    ids = docs.select("doc_id", "lang", "source", encode("text").alias("ids"))
    return ids.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality classifier", good_documents),
    ("line deduplication", new_passages),
    ("near duplicates", one_of_each_group),
    ("mixture", target_mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's rows."""
    queries.share_package(spark)
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
