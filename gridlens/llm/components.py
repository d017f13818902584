"""Connected components of a link table, by joins that only ever move small rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node of `links` (a, b); the component is its smallest node.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours, and then its smaller ones, to the smallest node it knows.
    Chains shrink to about half in each round.  A node with very many
    neighbours is aggregated map-side and never gathered.  Each round is stored
    in the shared folder.  Nodes must not be null.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components"
    )
    while True:
        # Larger neighbours of each node move to the smallest of its neighbourhood.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Smaller neighbours of each node, and the node itself, move to the smallest of them.
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        moved = larger.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        settled = stored(moved.distinct(), "components")
        same = [table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first() for table in (edges, settled)]
        edges = settled
        if same[0] == same[1]:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
