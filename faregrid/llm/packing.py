"""Packing of tokenised documents into training sequences of one length.

All documents are laid end to end and cut every ``length`` tokens, so only the last sequence can
fall short.  Where a document starts follows from two passes: the first stores each partition's
token ids with a running count, the second adds up the partitions' totals, one number each.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faregrid.llm.batches import cuts
from faregrid.session import new_run_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
LENGTH = 4096
KNOWN_WORDS = 300_000
SPECIAL = b"<|"  # what the names of special tokens begin with
# Byte-level vocabularies write each byte as a printable character: Latin-1 where it has one, the next
# free code points from 256 on for the others.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
LETTERS = {byte: 256 + n for n, byte in enumerate(sorted({*range(256)} - {*PRINTABLE}))}


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class WordTokenizer:
    """Token ids of texts for a byte-level tokenizer that lower-cases, drops white space, and parts
    letters from everything else, so that words stand alone.

    Corpora repeat their words, so a distinct word is tokenised once for as long as it stays among
    the known ones, of which about ``KNOWN_WORDS`` are held at most.
    """

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, words: list[bytes]) -> None:
        """Words of letters go straight to the vocabulary's merges; a stop or comma after them is a
        token of its own.  The tokenizer sees to all others."""
        others, texts, ends = [], [], {end: self._whole([end.decode()])[0] for end in (b"", b".", b",")}
        for word in words:
            end = word[-1:] if word[-1:] in (b".", b",") else b""
            stem = word[:-1] if end else word
            ids = self.known.get(stem) if end else None
            if ids is None:
                text = stem.decode()
                if not text.isalpha() or not (text.isascii() or text == text.lower() and is_normalized("NFC", text)):
                    others.append(word)
                    texts.append(word.decode())
                    continue
                tokens = self.model.tokenize(stem.decode("latin-1").translate(LETTERS))
                ids = self.known[stem] = array("I", [token.id for token in tokens]).tobytes()
            if end:
                self.known[word] = ids + ends[end]
        self.known.update(zip(others, self._whole(texts)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        # On bytes, lower() changes A-Z alone and split() cuts at ASCII white space alone; the
        # tokenizer sees to all other letters and spaces.
        data = [text.encode() for text in texts]
        split = [[] if SPECIAL in x else x.lower().split() for x in data]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self._learn(list(set().union(*split).difference(self.known)))
        return [self._whole([text])[0] if SPECIAL in x else b"".join(map(self.known.__getitem__, words))
                for text, x, words in zip(texts, data, split)]


def token_ids(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
              end: int = END_OF_DOCUMENT) -> DataFrame:
    """``key``, ``ids`` (little-endian unsigned 32-bit token ids, then the id ``end``),
    ``tokens`` (their number), ``part`` and ``before`` (tokens of the partition's earlier rows).

    A NULL or empty text gives ``end`` alone.
    """
    kind = docs.schema[key].dataType.simpleString()
    closing = np.array([end], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        words = WordTokenizer(tokenizer)  # a task's own: idle workers hold no words
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for run in cuts(batch.column(1)):
                some = batch.slice(*run)
                ids = [x + closing for x in words.encode(some.column(1).fill_null("").to_pylist())]
                tokens = np.array([len(x) // 4 for x in ids], "int64")
                starts = before + np.cumsum(tokens) - tokens
                before += int(tokens.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(ids, pa.binary()), pa.array(tokens),
                     pa.array(np.full(len(ids), part)), pa.array(starts)],
                    ["key", "ids", "tokens", "part", "before"])

    return docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        encode, f"key {kind}, ids binary, tokens long, part long, before long")


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         length: int = LENGTH, end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row for each piece of a document: ``key``, ``start`` (the document's tokens before the
    piece), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place
    in its sequence).

    Every token lies in exactly one piece, and every sequence but the last is full.  Every row is
    packed, also rows that repeat a key or text.  ``tokenizer`` is the path of a tokenizer file
    that all executors can read.
    """
    stored = f"{new_run_folder(docs.sparkSession, 'token-ids')}/ids"
    token_ids(docs, tokenizer, key, text, end).write.option("compression", "zstd").parquet(stored)
    ids = docs.sparkSession.read.parquet(stored)
    totals = ids.groupBy("part").agg(F.sum("tokens").alias("n"))
    starts = totals.selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS part_start")
    placed = ids.join(F.broadcast(starts), "part").withColumn("at", F.expr("part_start + before"))
    pieces = placed.select("*", F.explode(F.expr(
        f"sequence(at div {length}, (at + tokens - 1) div {length})")).alias("sequence_id"))
    pieces = (pieces.withColumn("from", F.greatest("at", F.col("sequence_id") * length))
              .withColumn("to", F.least(F.expr("at + tokens"), (F.col("sequence_id") + 1) * length)))
    return pieces.select(
        F.col("key").alias(key), F.expr("`from` - at").alias("start"),
        F.expr("`to` - `from`").alias("length"),
        F.expr("substring(ids, cast(4 * (`from` - at) + 1 AS int), cast(4 * (`to` - `from`) AS int))")
        .alias("ids"), F.col("tokens").alias("doc_tokens"), "sequence_id",
        F.expr(f"`from` - sequence_id * {length}").alias("offset"))
