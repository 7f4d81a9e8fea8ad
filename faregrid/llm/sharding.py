"""Shards cut along a Hilbert curve through several metadata columns.

Rows that lie close together in *all* the chosen columns get close positions on the curve, so
each shard covers a small box of the metadata space and a filter on any of the columns, alone or
combined, skips most files by their minimum and maximum.  Every step is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.session import cut_lineage

BITS = 5


def _step(value: Column, bounds: Sequence, kind: str, steps: int) -> Column:
    """The value's step by how many of the bounds lie below it.  Few bounds (few distinct
    values) spread over all steps; NULL takes the first."""
    below = F.filter(F.lit(bounds).cast(f"array<{kind}>"), lambda bound: bound < value)
    return F.coalesce(F.floor(F.size(below) * steps / (len(bounds) + 1)), F.lit(0))


def _string_bounds(df: DataFrame, name: str, steps: int) -> list[str]:
    """At most ``steps - 1`` of the column's distinct values, evenly spaced in their order."""
    values = number_rows(df.select(name).filter(F.col(name).isNotNull()).distinct(), [name])
    last = values.filter(f"position < total - 1 AND (position + 1) * {steps} div total > position * {steps} div total")
    return sorted((row[0] for row in last.select(name).collect()), key=str.encode)


def _cells(df: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Each dimension cut into at most 2^bits steps: numbers at their quantiles, strings by the rank of
    the whole value."""
    steps, strings = 2 ** bits, {d for d in dimensions if isinstance(df.schema[d].dataType, T.StringType)}
    cuts = [i / steps for i in range(1, steps)]
    quantiles = df.agg(F.lit(0), *(F.percentile_approx(F.col(d).cast("double"), cuts, 1000).alias(f"_{i}")
                                   for i, d in enumerate(dimensions) if d not in strings)).first()
    cells = []
    for i, d in enumerate(dimensions):
        text = d in strings
        bounds = _string_bounds(df, d, steps) if text else sorted(set(quantiles[f"_{i}"] or []))
        cells.append(_step(F.col(d) if text else F.col(d).cast("double"), bounds, "string" if text else "double", steps)
                     if bounds else F.lit(0).cast("long"))
    return cells


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int, name: str) -> DataFrame:
    """Replaces the ``bits``-bit coordinates in ``axes`` by their position on the Hilbert curve,
    in column ``name`` (J. Skilling, "Programming the Hilbert curve", 2004)."""
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            flip = F.col(axis).bitwiseAND(1 << bit) != 0
            swap = F.col(axes[0]).bitwiseXOR(F.col(axis)).bitwiseAND(low)
            df = df.withColumn("_turn", F.when(flip, low).otherwise(swap))
            turned = {axes[0]: F.col(axes[0]).bitwiseXOR(F.col("_turn"))}
            if axis != axes[0]:
                turned[axis] = F.when(flip, F.col(axis)).otherwise(
                    F.col(axis).bitwiseXOR(F.col("_turn")))
            df = df.withColumns(turned)
    for before, axis in zip(axes, axes[1:]):  # Gray code
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    last = F.col(axes[-1])
    df = df.withColumn("_turn", reduce(Column.bitwiseXOR, (
        F.when(last.bitwiseAND(1 << bit) != 0, (1 << bit) - 1).otherwise(0)
        for bit in range(1, bits)), F.lit(0).cast("long")))
    digits = (F.shiftright(F.col(axis).bitwiseXOR(F.col("_turn")), bit).bitwiseAND(1)
              for bit in range(bits - 1, -1, -1) for axis in axes)
    return df.withColumn(name, reduce(lambda index, digit: index * 2 + digit, digits)).drop(
        "_turn", *axes)


def number_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``position`` (0, 1, ... in the given order) and ``total`` without ever sorting in one
    task: range partitions are sorted apart, and only their row counts are summed up, one number
    a partition."""
    placed = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id()))
    # The generated id holds the partition above bit 33 and the row within it below.
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    counts = placed.groupBy("_part").agg(F.count("*").alias("_n"))
    starts = counts.selectExpr("_part", "sum(_n) OVER (ORDER BY _part) - _n AS _start",
                               "sum(_n) OVER () AS total")
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn("position", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_at", "_part", "_start"))


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str], shards: int, key: str = "doc_id",
                   text: str = "text", bits: int = BITS) -> DataFrame:
    """One row per input row: ``key``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` (0 to shards - 1, row counts at most one apart) and ``slot`` (0, 1, ... within the
    shard, in curve order).

    Rows of the same cell are ordered by text, so copies lie side by side.  A NULL text counts as
    empty, a NULL dimension as the smallest value.  With fewer rows than shards, some shards
    stay empty.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    cells = {f"axis{i}": cell for i, cell in enumerate(_cells(docs, dimensions, bits))}
    rows = docs.select(F.col(key).alias("key"), F.octet_length(content).cast("long").alias("size"),
                       F.crc32(content).alias("text_crc32"),
                       *(cell.alias(axis) for axis, cell in cells.items()))
    placed = number_rows(with_hilbert_index(rows, list(cells), bits, "curve"),
                         ["curve", "text_crc32", "size", "key"])
    return (placed.withColumn("shard", F.expr(f"position * {shards} div total"))
            .select(F.col("key").alias(key), (F.col("size") + 16).alias("size"), "text_crc32",
                    F.col("shard").cast("int").alias("shard"),
                    F.expr(f"position - (shard * total + {shards - 1}) div {shards}").alias("slot")))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, key: str = "doc_id") -> None:
    """Writes ``docs`` as Parquet below ``path``, a new folder with a subfolder for each shard and
    rows in curve order; a large shard is written by several tasks."""
    (docs.join(placed.select(key, "shard", "slot"), key)
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot")
     .write.partitionBy("shard").parquet(path))
