"""Fingerprints against the sets of word runs they stand for."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from faregrid.llm.fingerprints import LEAST, SHARE, TOP, containment, fingerprint, likeness, merged, shingle_hashes


def word_runs(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    return rows.select("*", likeness(F.col("x"), F.col("y")).alias("like"),
                       containment(F.col("x"), F.col("y")).alias("within"),
                       merged(F.col("x"), F.col("y")).alias("both"),
                       shingle_hashes(F.col("a")).alias("all_a"), shingle_hashes(F.col("b")).alias("all_b")).collect()


def test_short_texts_compare_exactly(spark):
    pairs = [(None, None), ("", " \n"), (None, "one"), ("one two", "one two"), ("One\ttwo ", "one two"),
             ("one two", "two one"), ("a b c d e f g", "a b c d e f h"), ("a a a a a a a a", "a a a a a")]
    for row in compared(spark, pairs):
        a, b = word_runs(row.a), word_runs(row.b)
        assert row.like == (len(a & b) / len(a | b) if a | b else 1)
        assert row.within == (len(a & b) / len(a) if a else None)
        assert len(row.x) == len(a)


def test_long_texts_compare_closely_and_merge(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    text = [draw.choice(words) for _ in range(20_000)]
    pairs = [(" ".join(text[:size]), " ".join(text[at:])) for size, at in
             ((20_000, 0), (20_000, 10_000), (12_000, 6_000), (400, 0), (70, 0), (500, 15_000))]
    for row in compared(spark, pairs):
        a, b = word_runs(row.a), word_runs(row.b)
        assert abs(row.like - len(a & b) / len(a | b)) < 0.05
        assert row.within is None or abs(row.within - len(a & b) / len(a)) < 0.2
        hashes = sorted({*row.all_a, *row.all_b})
        assert row.both == hashes[:max(LEAST, sum(h < TOP // SHARE for h in hashes))]
    assert compared(spark, pairs[:1])[0].like == 1
