"""Fuzzy deduplication of lines across documents.

Lines get MinHash signatures of their character shingles.  Lines that agree in any band of the
signature are candidates, and those whose exact Jaccard similarity suffices are linked; of every
connected group of similar lines the first stays.

Equal lines are settled first, by digest; only one of each text takes part in the comparison.  Each
is first compared with the first line of its bands, which settles most bands.  Where a band's lines
still lie in several groups, as template lines with a few own words do, they are compared with
random lines of finer bands, which joins large groups with few links, and what is then still apart is
compared across groups; sizes and sketches of the shingle sets rule out most pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid.llm.batches import sorted_distinct
from faregrid.llm.components import connected_components
from faregrid.session import new_run_folder

SHINGLE = 8
BANDS, ROWS = 6, 3
PERCENT = 80
LINES = 5000
PAIRS = 1000
SKETCH_WORDS = 16  # of 64 bits
BLOCK = 1000
ROUNDS = 3  # of random lines to compare with, before all pairs across groups
_random = np.random.default_rng(7)
MULTIPLIERS = (_random.integers(0, 1 << 31, BANDS * ROWS) * 2 + 1).astype("uint32")


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character shingles of the lines, and where each line's begin.  A line shorter
    than a shingle is filled up."""
    padded = [line.ljust(SHINGLE, "\0") for line in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), "<u4").astype("uint64")
    rolled = np.zeros(max(0, len(codes) - SHINGLE + 1), "uint64")
    for at in range(SHINGLE):
        rolled = rolled * np.uint64(0x100000001B3) + codes[at:at + len(rolled)]
    rolled ^= rolled >> np.uint64(29)
    rolled = (rolled * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)
    lengths = np.array([len(line) for line in padded])
    starts = np.cumsum(lengths) - lengths
    inside = np.ones(len(codes), bool)
    for back in range(1, SHINGLE):
        inside[starts + lengths - back] = False
    counts = lengths - SHINGLE + 1
    return rolled[inside[:len(rolled)]].astype("uint32"), np.cumsum(counts) - counts


def bands(lines: list[str]) -> np.ndarray:
    """A row for each line, a column for each band of its signature."""
    hashes, starts = _shingles(lines)
    least = np.stack([np.minimum.reduceat(hashes * m, starts) for m in MULTIPLIERS]).astype("uint64")
    joined = np.zeros((BANDS, len(lines)), "uint64")
    for row in range(ROWS):
        joined = (joined ^ least[row::ROWS]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(31)
    return (joined + np.arange(BANDS, dtype="uint64")[:, None]).T


def _owned(lines: list[str]) -> np.ndarray:
    """The distinct shingles of each line, its number above their 32 bits."""
    hashes, starts = _shingles(lines)
    owners = np.repeat(np.arange(len(lines), dtype="uint64"), np.diff(np.append(starts, len(hashes))))
    return sorted_distinct(owners << np.uint64(32) | hashes)


def outlines(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The size of each line's shingle set, and a parity sketch of it: two sketches differ in at most
    as many bits as there are shingles of only one line."""
    distinct = _owned(lines)
    owners, bits = (distinct >> np.uint64(32)).astype("int64"), 64 * SKETCH_WORDS
    places = owners * bits + (distinct & np.uint64(bits - 1)).astype("int64")
    odd = (np.bincount(places, minlength=len(lines) * bits) & 1).astype("uint8")
    return np.bincount(owners, minlength=len(lines)), np.packbits(odd).view("int64").reshape(-1, SKETCH_WORDS)


def jaccard_reaches(a: str, b: str, percent: int) -> bool:
    """Exact comparison of the two lines' shingle sets."""
    x, y = ({line[i:i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))} for line in (a, b))
    common = len(x & y)
    return 100 * common >= percent * (len(x) + len(y) - common)


def similar_lines(a: list[str], b: list[str], percent: int) -> np.ndarray:
    """Whether each line of ``a`` is similar to the one of ``b`` beside it.  Hashed shingles settle all
    pairs but those so close to ``percent`` that a few equal hashes could decide; these are compared as
    they are."""
    equal = np.array([x == y for x, y in zip(a, b)], bool)
    rest = np.flatnonzero(~equal)
    if not len(rest):
        return equal
    sides = [_owned([lines[i] for i in rest]) for lines in (a, b)]
    shared = np.intersect1d(*sides, assume_unique=True)
    of_a, of_b, common = (np.bincount((x >> np.uint64(32)).astype("int64"), minlength=len(rest))
                          for x in (*sides, shared))
    over = 100 * common - percent * (of_a + of_b - common)
    equal[rest] = over >= 0
    for i in rest[np.abs(over) <= 5 * (100 + percent)]:
        equal[i] = jaccard_reaches(a[i], b[i], percent)
    return equal


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   percent: int = PERCENT) -> DataFrame:
    """The lines that repeat an earlier one: ``key`` and ``line`` (from 0), and the line that stays
    for them, ``kept_key`` and ``kept_line``.

    Keys are integers; rows with one key and different texts are told apart, and a NULL key is a key.
    Blank lines are left alone; a NULL text has no lines.  "Earlier" means earlier in the stored table.
    Of lines exactly as similar as ``percent``, banding finds 98.7 %, and of those 90 % similar 99.9 %.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "lines")
    texts = (docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
             .filter("text IS NOT NULL").withColumn("version", F.xxhash64("text")))
    digest, columns = ["high", "low"], [f"band{i}" for i in range(BANDS)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, version, i, line)
                    for doc, version, text in zip(*(batch[name].to_pylist() for name in ("doc", "version", "text")))
                    for i, line in enumerate(text.split("\n")) if line.strip()]
            for at in range(0, len(rows), LINES):
                ids, versions, numbers, lines = zip(*rows[at:at + LINES])
                digests = b"".join(blake2b(line.encode(), digest_size=16).digest() for line in lines)
                values = np.hstack([np.frombuffer(digests, "int64").reshape(-1, 2), bands(lines).view("int64")])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(numbers, pa.int32()),
                     *map(pa.array, values.T.copy())], ["doc", "version", "line", *digest, *columns])

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    longs = ", ".join(f"{name} long" for name in (*digest, *columns))
    signed = stored(texts.mapInArrow(sign, f"doc long, version long, line int, {longs}")
                    .withColumn("id", F.monotonically_increasing_id()), "signed")
    # One line of each text, the first; equal lines have equal bands.
    distinct = stored(signed.groupBy(digest).agg(
        F.min("id").alias("id"), F.max("id").alias("last"), *(F.min(name).alias(name) for name in columns)), "distinct")
    banded = distinct.select("id", F.array(*columns).alias("bands"))
    entries = banded.select("id", F.explode("bands").alias("band"))
    # One row a band, so its parts are even and fit in memory, unlike those of the entries.
    firsts = stored(entries.groupBy("band").agg(F.min("id").alias("b"), F.max("id").alias("last"))
                    .filter("b < last").drop("last"), "firsts")
    pairs = stored(entries.join(firsts.hint("shuffle_hash"), "band").filter("id > b")
                   .select(F.col("id").alias("a"), "b").distinct(), "pairs")

    places = signed.select("id", "doc", "line")
    wanted = (pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
              .join(signed.select("id", "doc", "version", "line"), "id")
              .groupBy(F.col("doc").alias("owner"), "version")
              .agg(F.collect_list(F.struct("id", "line")).alias("wanted")))
    lines = stored(texts.join(wanted, "version").filter(F.col("doc").eqNullSafe(F.col("owner")))
                   .select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("at"))
                   .select("at.id", F.get("lines", "at.line").alias("content")), "candidates")

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        found = [similar_lines(a.slice(at, PAIRS).to_pylist(), b.slice(at, PAIRS).to_pylist(), percent)
                 for at in range(0, len(a), PAIRS)]
        return pa.array(np.concatenate([np.array([], bool), *found]))

    def compared(pairs: DataFrame) -> DataFrame:
        return (pairs.join(lines.toDF("a", "content_a"), "a").join(lines.toDF("b", "content_b"), "b")
                .withColumn("linked", similar("content_a", "content_b")).drop("content_a", "content_b"))

    answers = stored(compared(pairs), "answers")
    groups = connected_components(answers.filter("linked"))

    # Bands whose lines still lie in several groups.
    def grouped(df: DataFrame, node: str, group: str) -> DataFrame:
        return (df.join(groups.toDF(node, group), node, "left")
                .withColumn(group, F.coalesce(group, node)))

    apart = grouped(grouped(answers.filter("NOT linked"), "a", "group_a"), "b", "group_b").filter("group_a <> group_b")
    open_bands = stored(apart.select("a", "b").join(banded.toDF("a", "bands_a"), "a")
                        .join(banded.toDF("b", "bands_b"), "b")
                        .select(F.explode(F.array_intersect("bands_a", "bands_b")).alias("band")).distinct(), "open")
    if not open_bands.isEmpty():
        words = [f"s{i}" for i in range(SKETCH_WORDS)]

        def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, LINES):
                    some = batch.slice(at, LINES)
                    sizes, sketches = outlines(some["content"].to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [some["id"], pa.array(sizes, pa.int64()), *map(pa.array, sketches.T.copy())],
                        ["id", "n", *words])

        def near(x: str, y: str) -> Column:
            """Whether sizes and sketches of two outlines leave it open that the lines are similar."""
            n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
            differing = sum((F.bit_count(F.col(f"{x}.{word}").bitwiseXOR(F.col(f"{y}.{word}"))) for word in words),
                            F.lit(0))
            return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
                    & (differing * (100 + percent) <= (100 - percent) * (n + m)))

        def joined(links: DataFrame, name: str) -> DataFrame:
            """The groups after joining those that ``links`` connects."""
            merged = connected_components(stored(links, f"{name}_links"))
            return stored(groups.join(merged.toDF("component", "into"), "component", "left")
                          .select("node", F.coalesce("into", "component").alias("component"))
                          .union(merged.join(groups, "node", "left_anti")), name)

        members = stored(entries.join(open_bands, "band"), "members")
        outlined = stored(members.select("id").distinct().join(lines, "id").mapInArrow(
            outline, "id long, n long, " + ", ".join(f"{word} long" for word in words)), "outlines")
        finer = stored(members.join(banded, "id").select("id", "band", F.explode("bands").alias("other")), "finer")
        for turn in range(ROUNDS):
            here = grouped(finer, "id", "group")
            chosen = (here.groupBy("band", "other")
                      .agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "group")).alias("chosen"))
                      .select("band", "other", F.col("chosen.id").alias("b"), F.col("chosen.group").alias("group_b")))
            met = (here.join(chosen, ["band", "other"]).filter(F.col("group") != F.col("group_b"))
                   .select(F.col("id").alias("a"), "b", F.col("group").alias("group_a"), "group_b").distinct())
            met = (met.join(outlined.alias("x"), F.col("a") == F.col("x.id"))
                   .join(outlined.alias("y"), F.col("b") == F.col("y.id")).filter(near("x", "y"))
                   .select("a", "b", "group_a", "group_b"))
            links = compared(met).filter("linked").select("group_a", "group_b").toDF("a", "b").distinct()
            groups = joined(links, f"groups_{turn}")

        rest = stored(grouped(members, "id", "group").join(outlined, "id"), "rest")
        # A large band is dealt out in blocks: each of them meets all lines of the band.
        blocks = rest.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("size"))
        rest = rest.join(blocks.filter("size > 1").drop("size"), "band")
        left = rest.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks").alias("x")
        right = rest.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop(
            "blocks").alias("y")
        apart = ((F.col("x.band") == F.col("y.band")) & (F.col("x.block") == F.col("y.block"))
                 & (F.col("x.id") > F.col("y.id")) & (F.col("x.group") != F.col("y.group")) & near("x", "y"))
        more = stored(left.join(right, apart).select(
            F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.group").alias("group_a"),
            F.col("y.group").alias("group_b")).distinct(), "more")
        links = compared(more).filter("linked").select("group_a", "group_b").toDF("a", "b").distinct()
        groups = joined(links, "groups")

    moved = groups.filter("node <> component")
    copied = distinct.filter("id < last").select(*digest, F.col("id").alias("node"))
    copies = (signed.join(copied, digest).filter("id <> node").select("id", "node").join(moved, "node", "left")
              .select("id", F.coalesce("component", "node").alias("kept")))
    repeated = moved.toDF("id", "kept").union(copies)
    return (repeated.join(places.toDF("id", key, "line"), "id")
            .join(places.toDF("kept", "kept_key", "kept_line"), "kept")
            .select(key, "line", "kept_key", "kept_line"))
