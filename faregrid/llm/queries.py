"""Corpus jobs over the delivered tables, each a function of the session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import language_id, pii, sentencepiece_codec
from faregrid.llm.exact_dedup import mark_copies
from faregrid.llm.line_dedup import repeated_lines
from faregrid.llm.ngram_join import similar_documents
from faregrid.llm.packing import TOKENIZER, pack
from faregrid.llm.ranked_search import best_documents
from faregrid.llm.sharding import hilbert_shards
from faregrid.llm.vector_search import top_k
from faregrid.llm.warc import read_archives, write_archives
from faregrid.session import new_run_folder


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names, on this machine and on the executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the copy of its text that stays, the one with the largest id."""
    return mark_copies(table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty shards of equal row counts, cut along a Hilbert curve through source, language and
    length, so that filters on any of them skip most shards."""
    placed = hilbert_shards(table(spark, sf_dir, "documents"), ["source", "lang", "n_chars"], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    pieces = pack(table(spark, sf_dir, "documents"), tokenizer_file(TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages, repeated ones as revisits, and lists the records read back."""
    folder = new_run_folder(spark, "archives")
    write_archives(table(spark, sf_dir, "pages"), folder)
    page = "cast(regexp_extract({}, 'urn:page:(-?[0-9]+)', 1) AS long)"
    return read_archives(spark, folder).select(
        F.expr(page.format("record_id")).alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("stated_digest", ":", -1))
        .alias("payload_digest"),
        "record_type", F.expr(page.format("refers_to")).alias("refers_to"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, predicted from its text by a model that never saw the
    held-out quarter of the labels."""
    docs = table(spark, sf_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = language_id.fit(docs.filter("NOT held_out"))
    return (docs.withColumn("found", language_id.predict(F.col("text"), model))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of what is written in full,
    and all places, repeated mentions in looser notation included."""
    docs = table(spark, sf_dir, "documents")
    found = docs.select("doc_id", pii.personal_data(F.col("text"), pii.fit(docs)).alias("found"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("found.base"), 256).alias("base_sha256"),
                        listed("found.spans").alias("spans"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return similar_documents(table(spark, sf_dir, "documents"), words=4, percent=85)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    model = tokenizer_file(sentencepiece_codec.MODEL)
    ids = table(spark, sf_dir, "documents").select(
        "doc_id", "text", sentencepiece_codec.encode(F.col("text"), model).alias("token_ids"))
    restored = sentencepiece_codec.decode(F.col("token_ids"), model) == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                      restored.alias("restored"))


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line that repeats a similar line of any document, and the line that stays for it."""
    return repeated_lines(table(spark, sf_dir, "documents"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, as a lexical search ranks them."""
    return best_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), 50)
