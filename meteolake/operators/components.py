"""Connected components of an undirected graph, as iterated DataFrame joins.

Every vertex starts labelled with its own id. In each round a vertex takes the
smallest label among itself and its neighbours and passes it on to the vertex
its old label names; then every vertex takes the label of its label. Labels
therefore travel along chains in strides that double, and the number of rounds
grows with the logarithm of a chain's length. Rounds repeat until no label
falls any more; the label is then the smallest id of the component. Each
round's labels are checkpointed to the shared checkpoint folder, which bounds
the plan and lets a lost executor be recovered from that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex; ``edges`` holds (src, dst) pairs in either direction."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint()
    # No label ever rises, so an unchanged sum means unchanged labels.
    total = F.sum(F.col("label").cast("decimal(38,0)"))
    before, after = None, labels.agg(total).first()[0]
    while before != after:
        offered = both.join(labels.withColumnRenamed("id", "dst"), "dst").groupBy(F.col("src").alias("id")).agg(F.min("label").alias("offer"))
        relaxed = labels.join(offered, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", "offer").alias("label")
        )
        passed_on = relaxed.select("id", "label").unionByName(relaxed.select(F.col("old").alias("id"), "label"))
        hooked = passed_on.groupBy("id").agg(F.min("label").alias("label"))
        labels = (
            hooked.alias("v")
            .join(hooked.alias("p"), F.col("v.label") == F.col("p.id"))
            .select(F.col("v.id").alias("id"), F.col("p.label").alias("label"))
            .checkpoint()
        )
        before, after = after, labels.agg(total).first()[0]
    return labels.select("id", F.col("label").alias("component"))
