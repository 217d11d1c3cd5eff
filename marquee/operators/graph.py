"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts with its own
name as label; each round a node takes the smallest label among itself and its
neighbours, then the label of its label. Labels only decrease and always name
a node of the same component, so at the fixpoint each node is labelled with
the smallest node of its component. The loop stops when a round changes no
label; only that count reaches the driver. Each round's labels are
checkpointed, so the lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.lineage import cut_lineage


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self-loops dropped, each edge once."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: each node with the smallest node of its component.

    ``nodes`` has a ``node`` column (isolated nodes are their own component);
    ``edges`` has ``src, dst`` in both directions (see :func:`undirected`).
    Labels start as the smaller of a node and its smallest neighbour. Each
    round carries the previous label along, so whether anything changed is
    read from the checkpointed labels without another join. It ends when a
    round changes no label, which it must, since labels only decrease.
    """
    edges = cut_lineage(edges)
    smallest_neighbour = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("nb"))
    labels = cut_lineage(
        nodes.select("node")
        .distinct()
        .join(smallest_neighbour, "node", "left")
        .select("node", F.least(F.col("node"), F.coalesce(F.col("nb"), F.col("node"))).alias("label"))
    )
    while True:
        offers = edges.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), F.col("label"), F.lit(None).cast(labels.schema["label"].dataType).alias("old")
        )
        own = labels.select("node", "label", F.col("label").alias("old"))
        stepped = own.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        jumped = cut_lineage(
            stepped.join(hop, "label", "left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label"))).alias("label"), "old"
            )
        )
        changed = jumped.where(F.col("label") < F.col("old")).limit(1).count()
        labels = jumped.drop("old")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
