"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.llm.common import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (a, b: long).

    Each round hangs the root of every tree below the smallest root that a link
    leads to, then shortens all paths, so the rounds grow with the logarithm of
    the longest chain.  The links go down to those between different trees.
    """
    nodes = written(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node")), "components")
    while True:
        roots = lambda side: nodes.select(F.col("node").alias(side), F.col("component").alias(f"{side}_root"))
        links = written(
            links.join(roots("a"), "a").join(roots("b"), "b").where("a_root <> b_root")
            .select(F.greatest("a_root", "b_root").alias("a"), F.least("a_root", "b_root").alias("b")).distinct(),
            "component-links",
        )
        if links.isEmpty():
            return nodes
        parents = links.groupBy(F.col("a").alias("root")).agg(F.min("b").alias("parent"))
        # A parent is smaller than its root: following parents ends at a root that has none.
        parents = written(parents, "component-parents")
        while True:
            up = parents.select(F.col("root").alias("parent"), F.col("parent").alias("up"))
            jumped = written(parents.join(up, "parent", "left").select("root", F.coalesce("up", "parent").alias("parent"), F.col("up").isNotNull().alias("moved")), "component-parents")
            parents = jumped.select("root", "parent")
            if jumped.where("moved").isEmpty():
                break
        nodes = written(
            nodes.join(parents.withColumnRenamed("root", "component"), "component", "left").select("node", F.coalesce("parent", "component").alias("component")),
            "components",
        )
