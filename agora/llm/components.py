"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.runtime import write_table


def component_roots(links: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has the columns ``a`` and ``b``; direction and repeats don't matter.
    Returns ``node`` and ``root``.  Every node takes the smallest root among its
    neighbours and its root's root, round by round, until none changes.  Each round
    is a written table below ``folder``, so lost executors cost no earlier round.
    """
    links = links.where("a <> b")
    edges = write_table(
        links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/edges"
    )
    roots = write_table(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root"), F.lit(True).alias("moved")),
        f"{folder}/roots-0",
    )
    turn = 0
    while not roots.where("moved").isEmpty():
        turn += 1
        known = roots.select("node", "root")
        near = edges.join(known, edges.b == known.node).groupBy("a").agg(F.min("root").alias("near"))
        above = known.select(F.col("node").alias("root"), F.col("root").alias("above"))
        best = F.least("root", "near", "above")
        roots = write_table(
            known.join(near, known.node == near.a)
            .join(above, "root")
            .select("node", best.alias("root"), (best < F.col("root")).alias("moved")),
            f"{folder}/roots-{turn}",
        )
    return roots.select("node", "root")
