"""Exact search for the vectors with the highest inner products, by branch and bound.

Vectors are stored in blocks, one array per dimension.  A block's scores grow a few dimensions at
a time; after each step, candidates are dropped whose score so far cannot reach the ``k``-th best
any more, however much the remaining dimensions add (Cauchy-Schwarz on what is left of both
vectors), and the rest is compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
STEP = 16


def block_top_k(query: np.ndarray, query_id: int, ids: np.ndarray, columns: np.ndarray,
                rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of one block, the query's own row left out.

    ``columns`` has a row per dimension, ``rest`` the lengths of the vectors from every
    ``STEP``-th dimension on.  Scores are exact 64-bit integers; only bounds use floats, with a
    margin that covers their rounding.
    """
    alive = np.flatnonzero(ids != query_id)
    scores = np.zeros(len(alive), "int64")
    for step, at in enumerate(range(0, len(query), STEP)):
        for d in range(at, min(at + STEP, len(query))):
            column = columns[d] if len(alive) == columns.shape[1] else columns[d][alive]
            scores += query[d] * column
        left = query[at + STEP:].astype("float64")
        if len(left) and len(alive) > k:
            reach = np.sqrt(left @ left) * rest[step + 1][alive] * (1 + 1e-9) + 1
            sure = scores - reach
            keep = scores + reach >= np.partition(sure, -k)[-k]
            alive, scores = alive[keep], scores[keep]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][best], scores[best]


def _blocks(vectors: DataFrame) -> DataFrame:
    """Rows (dims, block, ids, columns): up to ``BLOCK_ROWS`` vectors of one length, stored by
    dimension as 64-bit integers."""

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dims, rows in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(rows), BLOCK_ROWS):
                    some = rows.iloc[at:at + BLOCK_ROWS]
                    columns = np.stack(some["vector"].to_list()).T
                    yield pd.DataFrame({"dims": [dims], "ids": [some["id"].to_numpy("int64").tobytes()],
                                        "columns": [np.ascontiguousarray(columns, "int64").tobytes()]})

    return vectors.mapInPandas(build, "dims long, ids binary, columns binary").withColumn(
        "block", F.monotonically_increasing_id())


def top_k(queries: DataFrame, vectors: DataFrame, k: int, scale: int = 1024, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of each query's ``k`` best vectors.

    Components become floor(scale * x); the score is their integer inner product, which has to fit
    64 bits.  Equal scores rank by smaller key.  Vectors that are NULL, empty, or hold a NULL, NaN
    or infinity take no part, and a query meets only vectors of its own length, never its own key.
    """
    def whole(df: DataFrame) -> DataFrame:
        parts = F.transform(vector, lambda x: x.cast("double"))
        bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.filter(F.col(key).isNotNull() & (F.size(vector) > 0) & ~bad)
                .select(F.col(key).cast("long").alias("id"),
                        F.transform(parts, lambda x: F.floor(x * scale)).alias("vector")))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, asked = np.frombuffer(row.ids, "int64"), np.frombuffer(row.query_ids, "int64")
                columns = np.frombuffer(row.columns, "int64").reshape(row.dims, -1)
                questions = np.frombuffer(row.query_columns, "int64").reshape(row.dims, -1).T
                squares = columns.astype("float64") ** 2
                rest = np.sqrt([squares[at:].sum(0) for at in range(0, row.dims, STEP)])
                for query_id, query in zip(asked, questions):
                    found, scores = block_top_k(query, query_id, ids, columns, rest, k)
                    yield pd.DataFrame({"query_id": query_id, key: found, "score": scores})

    # Each block of vectors meets each block of queries once.  Vector blocks are dealt over many places
    # and move once; the queries, of which there are few, go to every place.
    places = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = _blocks(whole(queries)).select(
        "dims", F.col("ids").alias("query_ids"), F.col("columns").alias("query_columns"),
        F.explode(F.sequence(F.lit(0), F.lit(places - 1))).alias("place"))
    dealt = _blocks(whole(vectors)).withColumn("place", F.pmod(F.xxhash64("block"), F.lit(places)).cast("int"))
    pairs = dealt.join(asked, ["dims", "place"])
    found = pairs.mapInPandas(search, f"query_id long, {key} long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
