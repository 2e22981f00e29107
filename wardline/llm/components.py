"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))"),
                    F.expr("bit_xor(xxhash64(root, node))")).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    edges: two columns of one orderable type, in any direction, repeats allowed.
    Returns ``node, root`` for all nodes other than the roots themselves.

    Each pass first links the larger neighbours of every node to its smallest
    neighbour, then its smaller neighbours.  Both steps keep components whole
    and flatten them to stars in a few passes (logarithmic in practice).  The
    minimum per node is combined on the map side and joined back, so a node
    with very many neighbours is never gathered in one task.  Every pass is
    written to the shared folder and read again, so lineage stays short.
    """
    left, right = edges.columns
    edges = (edges.where(F.col(left) != F.col(right))
             .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).distinct())
    edges = stored(edges, "components")
    seen = None
    while (now := _fingerprint(edges)) != seen:
        seen = now
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = (both.where(F.col("root") > F.col("node")).join(lowest, "node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("low").alias("root"))))
                         .alias("edge")).select("edge.*")
                 .where(F.col("node") != F.col("root")).distinct())
        edges = stored(small, "components")
    return edges
