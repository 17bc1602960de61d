"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.llm.frames import staged


def _stars(pairs: DataFrame, smaller_side: bool) -> DataFrame:
    """One contraction: hang neighbours of each node on the least node around it.

    The least neighbour is joined back from a written table. An aggregate within the
    same stage would keep all neighbours of a node in one task.
    """
    if smaller_side:
        around = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        around = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).select(
            F.col("a").alias("node"), F.col("b").alias("near"))
    least = staged(around.groupBy("node").agg(F.min("near").alias("root")).withColumn("root", F.least("root", "node")), "least-neighbours")
    hung = around.join(least, "node")
    if smaller_side:
        hung = hung.select(F.col("near").alias("a"), F.col("root").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("root").alias("b")))
    else:
        hung = hung.where(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("root").alias("b"))
    return hung.where(F.col("a") != F.col("b")).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node, root`` for every node that occurs in the pairs ``a, b`` of longs.

    ``root`` is the least node reachable. Each round is written to the shared
    folder; rounds end when the pairs no longer change, after about the logarithm
    of the number of nodes.
    """
    pairs = staged(pairs.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before or state[0] == 0:
            break
        before = tuple(state)
        pairs = staged(_stars(_stars(pairs, False), True), "links")
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
