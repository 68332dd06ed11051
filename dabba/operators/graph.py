"""Connected components of a bipartite entity-key graph, by label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.session import shared_dir


def connected_components(edges: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` links nodes to keys (a node sharing a key with another node is
    connected to it).  Each round, every key takes the smallest label of its
    nodes and every node the smallest label of its keys.  Both steps are
    group-bys with a map-side partial aggregate, so a key shared by a third
    of the nodes is no hotter than any other.  Labels are always node ids of
    the same component, so each round then also lets every node take the
    label of its label (pointer jumping): a long chain of accounts converges
    in a number of rounds that grows with the logarithm of its length rather
    than with the length.  Rounds repeat until no label changes; each
    round's labels are checkpointed to cut the lineage.  Nodes without a
    shared key are their own component.  Returns (node, component).
    """
    shared_dir(edges.sparkSession)
    all_links = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct()
    # A key held by one node links nothing.  Most keys (an email, a phone)
    # belong to one account, so the rounds run only on the nodes of shared
    # keys; the count per key is a partial aggregate, hot keys included.
    shared = all_links.groupBy("k").agg(F.count(F.lit(1)).alias("_nodes")).where(F.col("_nodes") >= 2).select("k")
    links = all_links.join(shared, "k").checkpoint()
    labels = links.select("n").distinct().withColumn("label", F.col("n"))
    while True:
        key_labels = links.join(labels, "n").groupBy("k").agg(F.min("label").alias("key_label"))
        proposed = links.join(key_labels, "k").groupBy("n").agg(F.min("key_label").alias("proposed"))
        stepped = labels.join(proposed, "n", "left").select(
            "n",
            F.least("label", F.coalesce("proposed", "label")).alias("_new"),
            F.col("label").alias("_old"),
        )
        # Pointer jumping: the label of a node's new label, itself a node.
        jumped = stepped.join(
            stepped.select(F.col("n").alias("_target"), F.col("_new").alias("_target_label")),
            F.col("_new") == F.col("_target"),
            "left",
        )
        updated = jumped.select(
            "n",
            F.least("_new", F.coalesce("_target_label", "_new")).alias("_new"),
            "_old",
        ).checkpoint()
        changed = updated.where(F.col("_new") != F.col("_old")).limit(1).count()
        labels = updated.select("n", F.col("_new").alias("label"))
        if changed == 0:
            nodes = all_links.select("n").distinct()
            return nodes.join(labels, "n", "left").select(
                F.col("n").alias(node), F.coalesce("label", "n").alias("component")
            )
