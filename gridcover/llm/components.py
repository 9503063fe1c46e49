"""Connected components of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """Each linked node with its component's smallest node: node, root. ``links`` has columns a and b.

    Every round, a node takes the least root among its neighbours' and its own, and then that
    root's root, so long chains shorten by half; it ends when nothing changes.
    """
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct(), "links")
    roots = cut_lineage(both.groupBy("a").agg(F.least(F.min("a"), F.min("b")).alias("root"))
                        .withColumnRenamed("a", "node"), "roots")
    while True:
        near = (both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near")))
        lower = roots.join(near, roots.node == near.a).select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        up = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = cut_lineage(lower.join(up, "root").select("node", "old", F.least("root", "above").alias("root")), "roots")
        if not new.where("root != old").limit(1).count():
            return new.select("node", "root")
        roots = new.select("node", "root")
