"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm import bpe, divergence, line_dedup, main_text, mixing, neighbours, quality, ranked_search, sharding, shingle_links, token_counts, warc
from cutover.session import new_run_folder

#: A document with more tokens than this does not fit the context that it is prepared for.
CONTEXT = 1024
#: Documents that score below this are rejected.
LEAST_QUALITY = 0.3


def share_package(spark: SparkSession) -> None:
    """Let Python workers find this package where the driver does, unless they are told otherwise."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe() -> bpe.Vocabulary:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds the context."""
    count = token_counts.token_counter(spark, byte_bpe())
    sized = _table(spark, folder, "documents").select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"),
    )
    return sized.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = byte_bpe()
    encode, decode = bpe.encoder(spark, vocabulary), bpe.decoder(spark, vocabulary)
    encoded = _table(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def held_out(key: str) -> Column:
    """A fifth of the documents, by a checksum of their id, that no classifier learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to keep."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").where(~held_out("doc_id"))
    weights = quality.fit(documents, labels, "doc_id", "text", "quality")
    scored = documents.select(
        "doc_id", held_out("doc_id").alias("held_out"), quality.scorer(spark, weights)("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with what is left of its text once passages seen earlier are deleted."""
    documents = _table(spark, folder, "documents")
    left = line_dedup.without_repeats(documents, "doc_id", "text")
    return left.select("doc_id", "deleted_lines", F.char_length("text").cast("long").alias("n_chars_left"), "text")


#: Target weights of the mixture: by length of text, by language, and alike for all sources.
MIXTURE = ({"long": 0.7, "short": 0.3}, {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}, {})


def mixture(documents: DataFrame) -> DataFrame:
    """Documents with the number of copies that the target mixture takes of each; a token is about four bytes."""
    tokens = F.ceil(F.octet_length("text") / 4)
    form = F.when(F.char_length("text") >= 2000, "long").otherwise("short")
    return mixing.mix(documents, "doc_id", tokens, {"form": form, "lang": F.col("lang"), "source": F.col("source")}, MIXTURE)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often the target mixture takes each document."""
    return mixture(_table(spark, folder, "documents")).select("doc_id", "lang", "source", "copies")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to web archives in the shared work folder, and list the records read back from them."""
    archives = new_run_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.with_main_text(_table(spark, folder, "pages"), "url", "html", "text")
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: those that links of at least 85% common four-word shingles connect."""
    return shingle_links.linked_documents(_table(spark, folder, "documents"), "doc_id", "text", 4, 0.85)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0, 20)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge from each other, and the terms that each uses most beyond the usual."""
    return divergence.source_divergence(_table(spark, folder, "documents"), "text", "lang", "source")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match the text of each benchmark item best."""
    documents, items = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    return ranked_search.search(documents, "doc_id", "text", items, "item_id", "text", 20)


#: Shards that the documents are dealt to.
SHARDS = 24


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a reproducible shuffle, with shards of equal numbers of rows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.sharded(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
