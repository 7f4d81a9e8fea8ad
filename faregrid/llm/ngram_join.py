"""Exact similarity join of documents by their sets of word n-grams.

Two documents link when the Jaccard similarity of their n-gram sets reaches a percentage.  Linked
sets share an n-gram among the first few of both, in any common order, so an index over those first
n-grams (rarest first) finds every link.  Relations between sets keep the lists of the index from
being paired up:

* Each list has a leader, the document whose own index n-grams are the most common, and all others
  are compared with it.  Edits bring rare n-grams, so the leader of near copies is the one closest to
  what they all share.  A list whose documents end up linked through leaders is finished: copies by
  the thousand cost one comparison each.
* In the remaining lists, entries are grouped into blocks of equal set size and position.  Blocks
  whose size and position rule a link out are skipped whole.
* For a pair that is left, the overlaps with their common leader bound the pair's own overlap and
  often settle it; only the rest is counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.batches import cuts, sorted_distinct
from faregrid.llm.components import connected_components
from faregrid.session import new_run_folder

COUNTERS = 1 << 22
CHUNK = 1 << 14
SKETCH_BITS = 1024
TEXTS = 200

WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(20240229)
BYTES = np.where(WHITE, 0, _random.integers(1, 1 << 63, 256)).astype("uint64")
BASE = np.uint64(0x9E3779B97F4A7C15)
PLACES = _random.integers(1, 1 << 63, 64).astype("uint64") * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct ``words``-word shingles.

    Words are runs without ASCII white space, A-Z in lower case.  A text with fewer words has all of
    them as its one shingle; a text without words has none.
    """
    encoded = [(text or "").encode() for text in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]).lower(), "uint8")
    white = WHITE[data]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    if not len(starts):
        return [np.array([], "uint64") for _ in texts]
    lengths = np.diff(np.append(starts, len(data)))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    hashes = _mixed(np.add.reduceat(BYTES[data[starts[0]:]] * powers[within], starts - starts[0]))
    firsts = np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for x in encoded]))
    joined = np.zeros(max(0, len(hashes) - words + 1), "uint64")
    for place in range(words):
        joined += hashes[place:place + len(joined)] * PLACES[place]
    joined = _mixed(joined)
    sets = []
    for first, end in zip(firsts, firsts[1:]):
        if 0 < end - first < words:
            short = hashes[first:end] * PLACES[:end - first]
            sets.append(_mixed(short.sum(keepdims=True) + np.uint64(end - first)))
        else:
            sets.append(sorted_distinct(joined[first:max(first, end - words + 1)]))
    return sets


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        for run in cuts(batch["text"], TEXTS):
            some = batch.slice(*run)
            yield some, shingle_sets(some["text"].to_pylist(), words)


def rarity(docs: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each of ``COUNTERS`` hash buckets are over all documents, as a
    level from 0 (rarest) to 255.  It only orders the index, so shared buckets do no harm."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, "int64")
        for _, sets in _sets(batches, words):
            buckets = np.concatenate(sets) >> np.uint64(42)
            counts += np.bincount(buckets.astype("int64"), minlength=COUNTERS)
        yield from _chunks(dict(enumerate(counts.reshape(-1, CHUNK))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_buffer(), "int64")
        yield from _chunks(sums)

    def _chunks(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for chunk, values in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array(
                [values.tobytes()], pa.binary())], ["chunk", "counts"])

    schema = "chunk long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    counts = np.zeros((COUNTERS // CHUNK, CHUNK), "int64")
    for row in rows:
        counts[row.chunk] = np.frombuffer(row.counts, "int64")
    counts = counts.ravel()
    bounds = np.unique(np.quantile(counts, np.arange(1, 224) / 224))
    tops = counts.max() / 2.0 ** np.arange(31, 0, -1)  # the few very common ones stay apart
    return np.searchsorted(np.append(bounds, tops[tops > bounds[-1]]), counts, "left").astype("uint8")


def _signatures(docs: DataFrame, words: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: ``id``, ``n`` (size of its set), ``digest`` (of the set), ``first`` (the n-grams
    that index it, rarest first), ``usual`` (how common those are on average) and ``bits`` (a parity
    sketch of the set)."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, words):
            firsts, usual, digests, bits = [], [], [], []
            for items in sets:
                ordered = np.sort((shared.value[items >> np.uint64(42)].astype("uint64") << np.uint64(56))
                                  | (items >> np.uint64(8)))
                least = -(-percent * len(items) // 100)
                ordered = ordered[:len(items) - least + 1]
                firsts.append(ordered.view("int64"))
                usual.append(ordered.mean() if len(ordered) else 0.0)
                digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                odd = np.bincount((items & np.uint64(SKETCH_BITS - 1)).astype("int64"), minlength=SKETCH_BITS) & 1
                bits.append(np.packbits(odd.astype("uint8")).view("int64"))
            offsets = np.cumsum([0] + [len(x) for x in firsts]).astype("int32")
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(x) for x in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(offsets, np.concatenate(firsts)), pa.array(usual, pa.float64()),
                 pa.ListArray.from_arrays(np.arange(len(bits) + 1, dtype="int32") * (SKETCH_BITS // 64),
                                          np.concatenate(bits))],
                ["id", "n", "digest", "first", "usual", "bits"])

    return docs.mapInArrow(sign, "id long, n long, digest binary, first array<long>, usual double, "
                                 "bits array<long>")


def _overlaps(pairs: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Adds ``common``, the number of shared n-grams, to the pairs (a, b)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            for run in cuts(batch["text_a"], TEXTS):
                some, common = batch.slice(*run), []
                for b, text, items in zip(some["b"].to_pylist(), some["text_b"],
                                          shingle_sets(some["text_a"].to_pylist(), words)):
                    if b != last:
                        last, known = b, shingle_sets([text.as_py()], words)[0]
                    common.append(len(np.intersect1d(items, known, assume_unique=True)))
                yield pa.RecordBatch.from_arrays([some["a"], some["b"], pa.array(common, pa.int64())],
                                                 ["a", "b", "common"])

    texts = docs.select("id", "text")
    return (pairs.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(count, "a long, b long, common long"))


def _linked(common: Column, percent: int) -> Column:
    return 100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (smallest key reachable by links) of every row.

    ``key`` is an integer.  Documents link when 100 times their shared n-grams reach ``percent``
    times their united ones.  NULL texts and texts without words have no n-grams and no links.
    Rows that repeat a key are one document only if their texts are equal too.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "similar-documents")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(_signatures(docs, words, percent, rarity(docs, words)), "sets")

    # Equal sets: one of them stands for all.
    equal = stored(sets.filter("n > 0").select("id", "digest").join(
        sets.filter("n > 0").groupBy("digest").agg(F.min("id").alias("b"), F.count("*").alias("copies"))
        .filter("copies > 1"), "digest").filter("id <> b").select(F.col("id").alias("a"), "b"), "equal")

    entries = (sets.join(equal.select(F.col("a").alias("id")), "id", "left_anti")
               .select("id", "usual", F.explode("first").alias("gram")))
    leaders = (entries.groupBy("gram").agg(F.max_by("id", "usual").alias("leader"), F.min("id").alias("low"),
                                           F.max("id").alias("high"))
               .filter("low < high").select("gram", "leader"))
    lists = stored(entries.drop("usual").join(leaders, "gram"), "lists")

    sizes = sets.select("id", "n", "bits")
    sketch = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                         F.lit(0), lambda total, bits: total + bits)

    def possible(pairs: DataFrame) -> DataFrame:
        """Drops pairs whose sizes or sketches already show too many n-grams of only one side."""
        both = pairs.join(sizes.toDF("a", "n_a", "bits_a"), "a").join(sizes.toDF("b", "n_b", "bits_b"), "b")
        return both.filter(_linked(F.least("n_a", "n_b"), percent)).filter(
            sketch * (100 + percent) <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).drop("bits_a", "bits_b")

    led = possible(lists.filter("id <> leader").select(F.col("id").alias("a"), F.col("leader").alias("b"))
                   .distinct())
    led = stored(led, "led")
    led = stored(led.join(_overlaps(led, docs, words), ["a", "b"]), "answers")
    links = equal.union(led.filter(_linked(F.col("common"), percent)).select("a", "b"))
    parts = connected_components(links)

    # Lists that still hold several components, by blocks of equal size and position.
    place = (sets.select("id", "n", F.posexplode("first").alias("position", "gram")))
    open_lists = (lists.join(parts.withColumnRenamed("node", "id"), "id", "left")
                  .withColumn("component", F.coalesce("component", "id")))
    several = open_lists.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.count("*").alias("rows")).filter("low < high AND rows > 2")
    open_lists = stored(open_lists.join(several.select("gram"), "gram").join(place, ["id", "gram"]), "open")
    blocks = open_lists.select("gram", "n", "position").distinct()
    least = F.ceil(F.lit(percent) * (F.col("n_a") + F.col("n_b")) / (100 + percent))
    rest = F.least(F.col("n_a") - F.col("position_a"), F.col("n_b") - F.col("position_b"))
    near = (blocks.toDF("gram", "n_a", "position_a").join(blocks.toDF("gram", "n_b", "position_b"), "gram")
            .filter(_linked(F.least("n_a", "n_b"), percent) & (rest >= least)))
    left = open_lists.select("gram", "leader", F.col("n").alias("n_a"), F.col("position").alias("position_a"),
                             F.col("id").alias("a"), F.col("component").alias("component_a"))
    right = open_lists.select("gram", F.col("n").alias("n_b"), F.col("position").alias("position_b"),
                              F.col("id").alias("b"), F.col("component").alias("component_b"))
    pairs = (left.join(near, ["gram", "n_a", "position_a"]).join(right, ["gram", "n_b", "position_b"])
             .filter("a > b AND component_a <> component_b AND a <> leader AND b <> leader")
             .groupBy("a", "b").agg(F.min("leader").alias("leader")))
    pairs = possible(pairs)

    # What both share with their leader bounds what they share with each other.
    known = led.select(F.col("a").alias("id"), F.col("b").alias("leader"), "common", F.col("n_b").alias("n"))
    pairs = (pairs.join(known.toDF("a", "leader", "common_a", "n"), ["a", "leader"], "left")
             .join(known.toDF("b", "leader", "common_b", "n_too"), ["b", "leader"], "left"))
    most = F.least("common_a", "common_b") + F.least(F.col("n_a") - F.col("common_a"),
                                                     F.col("n_b") - F.col("common_b"))
    sure = F.col("common_a") + F.col("common_b") - F.col("n")
    pairs = stored(pairs.withColumn("derived", F.coalesce(_linked(sure, percent), F.lit(False)))
                   .filter(F.coalesce(_linked(most, percent), F.lit(True))), "pairs")
    counted = pairs.filter("NOT derived")
    counted = (counted.join(_overlaps(counted, docs, words), ["a", "b"])
               .filter(_linked(F.col("common"), percent)).select("a", "b"))
    more = stored(pairs.filter("derived").select("a", "b").union(counted), "more")
    if not more.isEmpty():
        parts = connected_components(links.union(more))
    return (sets.select("id", "n").join(parts.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
