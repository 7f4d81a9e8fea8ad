"""Ranked lexical search: the highest-scoring documents of every query item, exactly.

One pass over the texts keeps, for each document, how often it holds each of the items' terms; from
then on only these small rows are read.  A task takes its documents block by block.  For an item, bit
operations write down which of its terms each document holds, and documents with the same mask form a
group.  A mask's highest possible score follows from the best score that each of its terms reaches in
the block, so groups are scored from the most promising mask downwards, until no other can enter the
item's best documents.  What the tasks find best is then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.session import new_run_folder

ITEMS = 10_000  # items that are searched for together
MASK_BITS = 63

# Every ASCII character but letters and digits parts terms; A-Z count as a-z.
LETTERS = bytes(ord(chr(c).lower()) if c >= 128 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(LETTERS).split()


def term_counts(docs: DataFrame, numbers: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Per document: ``key``, ``n`` (all its terms) and, of the numbered terms, ``terms`` and ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for value in batch["text"]:
                terms = terms_of(value.as_py())
                counts = Counter(map(number, terms))
                counts.pop(None, None)
                sizes.append(len(terms))
                found.append(counts)
            ends = np.cumsum([0] + [len(x) for x in found]).astype("int32")
            lists = [pa.ListArray.from_arrays(ends, np.fromiter((x for c in found for x in part(c)), "int64", ends[-1]))
                     for part in (Counter.keys, Counter.values)]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), *lists],
                                             ["key", "n", "terms", "counts"])

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        count, "key long, n long, terms array<long>, counts array<long>")


class _Block:
    """Some documents' scores for each term, by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.keys = batch["key"].to_numpy(zero_copy_only=False)
        sizes = batch["terms"].value_lengths().to_numpy(zero_copy_only=False)
        terms, counts = (batch[x].flatten().to_numpy(zero_copy_only=False) for x in ("terms", "counts"))
        rows = np.repeat(np.arange(len(sizes)), sizes)
        lengths = batch["m"].to_numpy(zero_copy_only=False)[rows]
        order = np.argsort(terms, kind="stable")
        self.rows = rows[order]
        self.scores = (weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * lengths)))[order]
        self.ends = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        here = slice(self.ends[term], self.ends[term + 1])
        return self.rows[here], self.scores[here]

    def masks(self, lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct mask's highest possible score, and each document's mask by its number."""
        group, best = np.zeros(len(self.keys), "int64"), np.zeros(1, "int64")
        for at in range(0, len(lists), MASK_BITS):
            part, mask = lists[at:at + MASK_BITS], np.zeros(len(self.keys), "int64")
            for bit, (rows, _) in enumerate(part):
                mask[rows] |= 1 << bit
            distinct, number = np.unique(mask, return_inverse=True)
            tops = sum((distinct >> bit & 1) * scores.max() for bit, (_, scores) in enumerate(part))
            both, group = np.unique(group * len(distinct) + number, return_inverse=True)
            best = best[both // len(distinct)] + tops[both % len(distinct)]
        return best, group

    def search(self, terms: list[int], k: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, keys) of this block and the ``known`` ones, best first."""
        lists = [found for found in map(self.of, terms) if len(found[0]) and found[1].max() > 0]
        if not lists:
            return known
        best, group = self.masks(lists)
        by_mask = np.argsort(-best[group], kind="stable")
        tops, at, step = best[group[by_mask]], 0, 4 * k
        while at < len(tops) and tops[at] > 0 and (len(known[0]) < k or tops[at] >= known[0][-1]):
            rows = np.sort(by_mask[at:at + step])
            scores = np.zeros(len(rows), "int64")
            for holders, values in lists:
                places = np.minimum(np.searchsorted(holders, rows), len(holders) - 1)
                scores += np.where(holders[places] == rows, values[places], 0)
            hit = scores > 0
            scores, keys = np.append(known[0], scores[hit]), np.append(known[1], self.keys[rows[hit]])
            first = np.lexsort((keys, -scores))[:k]
            known, at = (scores[first], keys[first]), at + step
        return known


def _searched(counted: DataFrame, items: dict[int, list[int]], weights: np.ndarray, k: int) -> DataFrame:
    """Each task's ``k`` best documents of every item: ``item``, ``key``, ``score``."""
    shared = counted.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        nothing = np.array([], "int64"), np.array([], "int64")
        found = dict.fromkeys(items, nothing)
        for batch in batches:
            block = _Block(batch, weights)
            for item, terms in items.items():
                found[item] = block.search(terms, k, found[item])
        for item, (scores, keys) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), item)), pa.array(keys), pa.array(scores)],
                                             ["item", "key", "score"])

    return counted.mapInArrow(search, "item long, key long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_key``, ``rank`` (from 1), ``key`` and ``score`` of each item's ``k`` highest-scoring
    documents with a score above 0; equal scores rank by ascending key.

    A document scores, for each distinct term of the item that it holds, the term's weight (rarer terms
    weigh more) times a share that grows with the term's count and falls with the document's length.
    All documents count, in whole texts.  Both keys are integers.  Rows that share an item key are one
    item; a NULL text has no terms; an item without known terms has no rows.  Items are searched for in
    blocks of ``ITEMS``, so their table may be of any size.
    """
    spark = docs.sparkSession
    texts = items.filter(F.col(item_key).isNotNull()).groupBy(F.col(item_key).cast("long")).agg(
        F.array_join(F.collect_list(item_text), " "))
    rows, found = texts.toLocalIterator(), []
    while block := list(islice(rows, ITEMS)):
        wanted = {item: set(terms_of(value)) for item, value in block}
        numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
        stored = f"{new_run_folder(spark, 'term-counts')}/documents"
        term_counts(docs, numbers, key, text).write.parquet(stored)
        counted = spark.read.parquet(stored)
        with_terms, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not total:
            continue
        holders = np.zeros(len(numbers), "int64")
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holders], "int64")
        length = F.expr(f"50 + cast(50 * cast(n AS decimal(19)) * {with_terms} div {total} AS long)")
        found.append(_searched(counted.withColumn("m", length), {
            item: sorted(map(numbers.__getitem__, terms)) for item, terms in wanted.items()}, weights, k))
    best = spark.createDataFrame([], "item long, key long, score long")
    for part in found:
        best = best.union(part)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "key")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")
