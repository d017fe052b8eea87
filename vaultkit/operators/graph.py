"""Connected components of a same-as graph with DataFrame joins.

Every node starts labelled with itself. Each round a node, and the node that its
label names, take the smallest label among its neighbours; then every node takes
its label's label. Trees of labels merge and flatten at once, so a chain settles
in a number of rounds that grows with the logarithm of its length. The loop ends
when a round changes nothing. Each round is written to the shared folder,
which keeps lineage short and lets Spark split the joins of a very large group.
Only a "did anything change" probe reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.session import fixed


def min_label_components(nodes: DataFrame, edges: DataFrame, node: str = "node", label: str = "label",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each node with the smallest node of its connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected. Edge ends missing from ``nodes`` are added.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    graph = fixed(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    all_nodes = nodes.select(F.col(node).alias("n")).unionByName(graph.select(F.col("a").alias("n"))).where(
        F.col("n").isNotNull()).distinct()
    labels = fixed(all_nodes.select("n", F.col("n").alias("l"), F.lit(True).alias("moved")))
    while labels.where("moved").limit(1).count():
        current = labels.select("n", "l", F.col("l").alias("old"))
        offered = fixed(graph.join(labels, graph["a"] == labels["n"]).groupBy(F.col("b").alias("n")).agg(F.min("l").alias("l")))
        to_root = offered.join(current.select("n", F.col("old").alias("root")), "n").select(F.col("root").alias("n"), "l")
        offers = offered.unionByName(to_root).withColumn("old", F.lit(None).cast(current.schema["old"].dataType))
        hooked = fixed(current.unionByName(offers).groupBy("n").agg(F.min("l").alias("l"), F.min("old").alias("old")))
        parent = hooked.select(F.col("n").alias("p"), F.col("l").alias("pl"))
        labels = fixed(hooked.join(parent, hooked["l"] == parent["p"]).select(
            "n", F.col("pl").alias("l"), (F.col("pl") != F.col("old")).alias("moved")))
    return labels.select(F.col("n").alias(node), F.col("l").alias(label))
