"""Exact deduplication of texts that no single popular text can slow down.

Copies are combined in three steps, and each compares whole texts, never digests alone:

1. every map task combines the copies it reads (the partial aggregation of step 2);
2. the copies of a text meet in ``salts`` separate groups, so a text that makes up a third of
   the corpus is merged by many tasks;
3. the at most ``salts`` winners of each text are combined.

Everything is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                salts: int = SALTS) -> DataFrame:
    """One row per input row: ``key``, ``keep_id`` (largest key among the rows with the same
    text), ``group_size``, ``kept`` and ``text_sha256``.

    A NULL text counts as empty.  Texts are equal only when identical.  Rows that repeat a key
    count one by one and share their decision.  No rows in, no rows out; other columns of
    ``docs`` are ignored, whatever their names.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), content.alias("content"))
    digests = [F.unhex(F.sha2("content", 256)).alias("sha"), F.xxhash64("content").alias("xx"),
               F.length("content").alias("chars")]

    salted = (rows.select("id", "content", digests[0],
                          F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"))
              .groupBy("sha", "salt", "content")
              .agg(F.max("id").alias("id"), F.count("*").alias("n")))
    winners = (salted.groupBy("sha", "content")
               .agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
               .select("sha", *digests[1:], "keep_id", "group_size"))

    # A row finds its group by SHA-256, a second digest and the length together: this only looks
    # up what the comparison of whole texts has settled.
    found = rows.select("id", *digests).join(winners, ["sha", "xx", "chars"])
    return found.select(F.col("id").alias(key), "keep_id", "group_size",
                        (F.col("id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that ``mark_copies`` keeps.  A row that repeats both
    key and text of another is kept once; rows without a key are dropped only as copies of a row
    that has one."""
    marked = mark_copies(docs, key, text)
    # One key column for the join and for repeated rows, so that texts move only once for both.
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    kept = marked.filter(F.coalesce("kept", F.col("keep_id").isNull())).select(name.alias("_name")).distinct()
    return (docs.withColumn("_name", name).join(kept, "_name", "left_semi")
            .dropDuplicates(["_name", text]).select(docs.columns))
