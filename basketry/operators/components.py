"""Connected components of a graph held as DataFrames.

Labels start as each node's own id and repeatedly take the smallest label
among a node and its neighbours, followed by a pointer-jumping step that
lets labels travel along already-merged paths. Each round is a join and a
grouped ``min`` over the edges; the labels are checkpointed every round so
the plan stays short, and the loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.workspace import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (column ``id``) with the smallest id of its component.

    ``edges`` has columns ``src`` and ``dst`` and is treated as undirected.
    Returns columns ``id`` and ``component``. Converges exactly; the number
    of rounds grows with the logarithm of the component diameter thanks to
    pointer jumping.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = nodes.select("id", F.col("id").alias("component")).checkpoint()
    while True:
        # Smallest label among each node's neighbours.
        offered = (both.join(labels.withColumnRenamed("id", "src"), "src")
                   .groupBy(F.col("dst").alias("id")).agg(F.min("component").alias("_offer")))
        step = (labels.join(offered, "id", "left")
                .select("id", F.least("component", F.coalesce("_offer", "component")).alias("component"),
                        F.col("component").alias("_old")))
        # Pointer jumping: adopt the label of the node named by the label. Only
        # nodes that are not their own label are worth looking up. Most nodes soon
        # share a few labels; adaptive execution splits the tasks of large ones.
        via = (step.where(F.col("component") != F.col("id"))
               .select(F.col("id").alias("component"), F.col("component").alias("_via")))
        label = F.least("component", F.coalesce("_via", "component"))
        jumped = (step.join(via, "component", "left")
                  .select("id", label.alias("component"), (label != F.col("_old")).alias("_changed"))
                  .checkpoint())
        labels = jumped.drop("_changed")
        if jumped.where("_changed").isEmpty():
            return labels
