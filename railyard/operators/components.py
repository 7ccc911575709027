"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.session import written


def _with_least(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges with the least neighbour of their node ``u``, and that neighbour per node."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    return edges.join(least, "u"), least


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the least node that each node of ``edges`` can reach.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and rows with a null do not matter, and a node without a neighbour has no
    row.  Each round links every node's larger neighbours, then its smaller
    ones, to the least node around it, until each component is a star around
    its least node; the rounds grow with the logarithm of the longest path.
    Least neighbours are combined before the shuffle, and the joins can be
    split where one node has many edges.
    """
    a, b = edges.columns[:2]
    now = written(edges.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        around, _ = _with_least(both)
        larger = (around.where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())
        around, least = _with_least(larger)
        now = written(around.where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
                      .unionByName(least.select("u", F.col("least").alias("v"))).distinct(), "components")
        found = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if found == state:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = found
