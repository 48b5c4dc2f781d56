"""Connected components of links, or of nodes that share values.

Every round, each node points to its least neighbour. Following pointers from
pointer to pointer doubles their reach, so chains of any length collapse in a
logarithmic number of joins. Each tree then becomes one node, and rounds go on
with the links between different trees until none is left. A link always joins
at least one pair of trees, so the loop ends by itself and needs no limit. Once
at most ``FEW_LINKS`` are left, one task finishes them with union-find, which
saves the last rounds their fixed cost.

Neighbours are only reduced to their minimum, which Spark does before the
shuffle, so a node with very many links is never gathered in one task. Every
step is cut off with ``checkpoint()``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwright.sources.storage import work_root

FEW_LINKS = 20_000


def _union(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    above: dict = {}

    def top(x):
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    for links in batches:
        for a, b in zip(links.n, links.m):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    if above:
        yield pd.DataFrame({"n": list(above), "p": [top(x) for x in above]})


def _roots(pointers: DataFrame) -> DataFrame:
    """``pointers`` (n, p) with every p replaced by the end of its chain."""
    while True:
        nodes, targets = pointers.alias("x"), pointers.alias("y")
        jumped = nodes.join(targets, F.col("x.p") == F.col("y.n")).select(
            F.col("x.n").alias("n"), F.col("y.p").alias("p"), (F.col("x.p") != F.col("y.p")).alias("moved")
        ).checkpoint()
        pointers = jumped.select("n", "p")
        if jumped.where("moved").isEmpty():
            return pointers


def linked_components(links: DataFrame, a: str = "a", b: str = "b", few_links: int = FEW_LINKS) -> DataFrame:
    """(``node``, ``component``) for every node of ``links``, whose columns
    ``a`` and ``b`` name linked nodes. The component is its least node. Links
    with a null end are ignored; a node linked to itself is a component."""
    work_root(links.sparkSession)
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("n"), F.col(b).alias("m"))
    both = ends.unionByName(ends.select(F.col("m").alias("n"), F.col("n").alias("m"))).distinct().checkpoint()
    found, n_links = None, both.count()
    while True:
        if n_links <= few_links:
            kind = both.schema["n"].dataType.simpleString()
            roots, n_links = both.coalesce(1).mapInPandas(_union, f"n {kind}, p {kind}").checkpoint(), 0
        else:
            hooked = both.groupBy("n").agg(F.min("m").alias("m")).select("n", F.least("n", "m").alias("p")).checkpoint()
            roots = _roots(hooked)
        if found is None:
            found = roots
        else:
            found = (
                found.join(roots.select(F.col("n").alias("p"), F.col("p").alias("q")), "p", "left")
                .select("n", F.coalesce("q", "p").alias("p"))
                .checkpoint()
            )
        if not n_links:
            return found.select(F.col("n").alias("node"), F.col("p").alias("component"))
        left = roots.select(F.col("n").alias("m"), F.col("p").alias("q"))
        both = (
            both.join(roots, "n").join(left, "m").where("p != q").select(F.col("p").alias("n"), F.col("q").alias("m"))
            .distinct().checkpoint()
        )
        n_links = both.count()


def connected_components(links: DataFrame, node: str = "node", value: str = "value") -> DataFrame:
    """``links`` holds (node, value) pairs; nodes sharing a value, directly or
    through chains, end in one component. Returns (node, component) where the
    component is the least node of it. Nodes without any value must be added
    by the caller as their own components."""
    pairs = links.select(F.col(node).alias("n"), F.col(value).alias("v"))
    least = pairs.groupBy("v").agg(F.min("n").alias("first"))
    found = linked_components(pairs.join(least, "v"), "n", "first")
    return found.select(F.col("node").alias(node), "component")
