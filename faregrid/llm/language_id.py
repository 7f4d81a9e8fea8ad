"""Language identification with a string kernel.

Two texts are as similar as the sets of character n-grams (one to three letters) they contain: the
number of shared n-grams over the geometric mean of both numbers.  The kernel is approximated from a
few landmark texts (Nystroem), and one ridge regression for each language learns on it from a
bounded sample.  For scoring, landmarks and regressions fold into one weight for each n-gram and
language, so a batch of texts takes one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = 3
SAMPLE_PER_LANGUAGE = 500
LANDMARKS_PER_LANGUAGE = 50
SAMPLE_PARTS = 64
RIDGE = 1e-3
BATCH = 128
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
# ASCII letters as they are; all other ASCII characters separate words.
ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], "uint32")


def ngram_presence(text: str) -> np.ndarray:
    """Which of the hashed n-gram buckets the whole text fills."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    codes = np.where(codes < 128, ASCII[np.minimum(codes, 127)], codes)
    present = np.zeros(BUCKETS, bool)
    rolling = np.zeros(len(codes) + 1, "uint32")
    for _ in range(min(ORDERS, len(codes))):
        rolling = (rolling[:-1] + codes[len(codes) - len(rolling) + 1:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        present[rolling >> np.uint32(17)] = True
    return present


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # a row for each bucket, a column for each language

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Regression values, about 1 for the text's language and 0 for others."""
        size = np.sqrt(np.maximum(present.sum(1), 1))[:, None]
        return present.astype("float32") @ self.weights / size


def _unit(bits: np.ndarray) -> np.ndarray:
    """Presence vectors of length 1 from rows of packed bits."""
    present = np.unpackbits(bits, axis=1).astype("float32")
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def train(bits: np.ndarray, languages: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE,
          ridge: float = RIDGE) -> LanguageModel:
    """Kernel ridge regression, one against the rest, on the first ``landmarks`` texts of each
    language as landmarks.  ``bits`` has a row of packed presence bits for each text."""
    names = sorted(set(languages))
    labels = np.array([names.index(x) for x in languages])
    chosen = np.concatenate([np.flatnonzero(labels == i)[:landmarks] for i in range(len(names))])
    marks = _unit(bits[chosen])
    kernel = np.concatenate([_unit(bits[at:at + BATCH]) @ marks.T for at in range(0, len(bits), BATCH)])
    inner = kernel[chosen] + 1e-8 * np.eye(len(chosen))
    alpha = np.linalg.solve(kernel.T @ kernel + ridge * len(bits) * inner,
                            kernel.T @ np.eye(len(names))[labels])
    return LanguageModel(names, marks.T @ alpha.astype("float32"))


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learns from at most ``per_language`` labelled texts of each language, chosen by a hash of
    their key.  None if no text has a label."""
    def least(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.xxhash64("key"), "key")
        return rows.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).drop("n")

    # Ranked in parts first, so that the last ranking of a language reads a bounded number of rows.
    labelled = (docs.select(F.col(key).alias("key"), F.col(lang).alias("lang")).filter("lang IS NOT NULL")
                .withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(SAMPLE_PARTS))))
    chosen = least(least(labelled, "lang", "part"), "lang").drop("part")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).filter("text IS NOT NULL")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(ngram_presence(x)).tobytes() for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["lang"], pa.array(bits, pa.binary())],
                                             ["key", "lang", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    rows = (texts.join(F.broadcast(chosen), "key").select("key", "lang", "text")
            .mapInArrow(features, f"key {kind}, lang string, bits binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda row: (row.lang, row.key, row.bits))
    bits = np.frombuffer(b"".join(row.bits for row in rows), "uint8").reshape(len(rows), -1)
    return train(bits, [row.lang for row in rows])


def predict(text: Column, model: LanguageModel | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A text that is NULL or has no letter gets ``und`` and 0, as does every text without a model.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def label(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for at in range(0, len(texts), BATCH):
            some = texts.slice(at, BATCH).to_pylist()
            best = np.zeros((len(some), 1))
            if model:
                best = model.scores(np.stack([ngram_presence(x or "") for x in some]))
            known = [bool(model and x and LETTER.search(x)) for x in some]
            langs += [model.languages[i] if ok else UNDETERMINED for i, ok in zip(best.argmax(1), known)]
            scores += [float(min(max(s, 0), 1)) if ok else 0.0 for s, ok in zip(best.max(1), known)]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])

    return label(text)
