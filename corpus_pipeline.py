"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept and returns them with the same columns; the
last returns packed token sequences.  ``run`` writes every stage's result as Parquet to the cluster's
shared folder, so a lost executor costs a stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.llm import language_id, pii
from faregrid.llm.exact_dedup import drop_copies
from faregrid.llm.ngram_join import similar_documents
from faregrid.llm.packing import TOKENIZER, pack
from faregrid.llm.queries import table, tokenizer_file
from faregrid.session import new_run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets ``lang`` to the language found in the text; drops documents without any (no letters).
    Where no text has a label to learn from, ``lang`` stays as it is."""
    model = language_id.fit(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_id.predict(F.col("text"), model))
    kept = found.filter(F.col("_found.lang") != language_id.UNDETERMINED)
    return kept.withColumn("lang", F.col("_found.lang")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, the one with the smallest id, of each group whose members share at least
    80 % of their five-word sequences."""
    groups = similar_documents(docs, words=5, percent=80)
    others = groups.filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    clean = docs.withColumn("text", pii.redact(F.col("text"), pii.fit(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of sequences of 4,096 tokens, with their token ids."""
    return pack(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
