"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.tables import stored


def _local_forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of one partition by one link from each node to its smallest relative there."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pd.DataFrame({"a": nodes, "b": [root(x) for x in nodes]}, dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (bigint columns ``a`` and ``b``) with the smallest node it can reach.

    Returns one row per node that has a link to another node: ``node``,
    ``component``.  Links with a null end and links of a node to itself are
    ignored; repeated links count once; no links give no rows.  Each pass first
    joins every neighbour larger than a node to the node's smallest neighbour,
    then the smaller ones, until nothing changes; the number of passes grows
    with the logarithm of the longest chain.  A node's links are only ever
    reduced by ``min`` and joined, so a node with very many links needs no
    memory of its own.
    """
    edges = links.select("a", "b").where("a <> b")
    edges = stored(edges.mapInPandas(_local_forest, "a bigint, b bigint").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        down = stored(down, "links")
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        edges = down.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(edges.select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
