"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``, whose
    columns are ``a`` and ``b``.

    Distributed union-find: every round, each node joins the smallest component next to it, and then
    follows its component's own label.  Rounds grow with the logarithm of the longest path.  Only
    minima are aggregated, so a node with very many links needs no memory of its own.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    both = cut_lineage(both)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    labels = cut_lineage(labels)
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        hooked = (labels.join(near, labels["node"] == near["a"])
                  .select("node", F.col("component").alias("before"),
                          F.least("component", "near").alias("component")))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("above"))
        jumped = hooked.join(roots, hooked["component"] == roots["root"]).select(
            "node", "before", F.least("component", "above").alias("component"))
        jumped = cut_lineage(jumped)
        labels = jumped.drop("before")
        if jumped.filter("component < before").isEmpty():
            return labels
