"""Connected components of links too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of the links ``a``-``b`` that join two groups still apart.

    ``label`` has the group of every node, at first the node itself, and is
    updated in place. However many links there are, at most one per node is
    returned, over all calls with the same labels."""
    kept = [np.zeros((2, 0), dtype=np.int64)]
    while True:
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return tuple(np.concatenate(kept, axis=1))
        larger, first = np.unique(np.maximum(label[a], label[b]), return_index=True)
        label[larger] = np.minimum(label[a[first]], label[b[first]])
        kept.append(np.stack([a[first], b[first]]))
        while (label[label] != label).any():
            label[:] = label[label]


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each node's component, as ``node``, ``root``.

    ``links`` has the long columns ``a`` and ``b``; nodes without a link to
    another node are absent from the result. Two steps alternate until
    nothing changes: every node first hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Each step is one aggregate and
    one join, so a node with very many neighbours is pre-aggregated and its
    join partition can be split. Rounds grow with the logarithm of the
    longest chain, and each is cut off by a checkpoint in the shared folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = _signature(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where("b > a and b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(smallest, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")
        )
        kept = smallest.select("a", F.col("m").alias("b"))
        links = moved.unionByName(kept).distinct().checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
