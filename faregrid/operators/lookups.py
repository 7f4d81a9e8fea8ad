"""Joins of trip rows to small lookups (payment names, zones).

No join carries a hint: Spark broadcasts a lookup whose size in bytes is below its threshold, when
planning or once the size is known at run time, and shuffles larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_lookup(fact: DataFrame, lookup: DataFrame, fact_key: str | Column, lookup_key: str,
                columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Left join adding ``columns`` ((lookup name, output name) pairs); an unmatched or NULL
    key gives NULLs and the fact row stays."""
    key = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    right = lookup.select(F.col(lookup_key).alias("__lookup_key"),
                          *[F.col(src).alias(dst) for src, dst in columns])
    return fact.join(right, key == F.col("__lookup_key"), "left").drop("__lookup_key")


def join_lookup_default(fact: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str,
                        label: str, output: str, key_default, label_default: str) -> DataFrame:
    """Left join where a NULL fact key is first replaced by ``key_default`` (in place) and an
    unmatched key is labelled ``label_default``."""
    fact = fact.withColumn(fact_key, F.coalesce(F.col(fact_key), F.lit(key_default)))
    joined = join_lookup(fact, lookup, fact_key, lookup_key, [(label, output)])
    return joined.withColumn(output, F.coalesce(F.col(output), F.lit(label_default)))


def join_dimension_roles(fact: DataFrame, dimension: DataFrame, key: str,
                         roles: Sequence[tuple[str, str]], columns: Sequence[str]) -> DataFrame:
    """Joins one dimension several times, once per role.

    ``roles`` are (fact key column, output prefix) pairs; each adds ``{prefix}_{column}`` for
    every dimension column.  Unmatched or NULL keys give NULLs.
    """
    dim = dimension.select(key, *columns)
    out = fact
    for fact_key, prefix in roles:
        right = dim.select(F.col(key).alias(f"__{prefix}_key"),
                           *[F.col(c).alias(f"{prefix}_{c}") for c in columns])
        out = (out.join(right, F.col(fact_key) == F.col(f"__{prefix}_key"), "left")
               .drop(f"__{prefix}_key"))
    return out


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key has no partner in ``right`` (NULL keys never match)."""
    return left.join(right.select(*keys), list(keys), "left_anti")
