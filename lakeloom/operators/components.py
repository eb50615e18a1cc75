"""Connected components of a bipartite graph, as iterated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import materialize


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every ``left`` node with the smallest ``left`` node of its component.

    ``edges`` holds one row per edge ``(left, right)`` (NULLs must be removed
    first). Each round carries the smallest label across both sides of every
    edge and then follows labels one more hop (pointer jumping: a node takes
    its label's label), which roughly halves the remaining distance per round.
    Every step is a grouped ``min`` that Spark combines map-side, so a hub
    node with many edges is reduced in each task before its key shuffles.

    The labels are cut from their lineage each round by writing them to the
    session's checkpoint folder, so a lost executor recomputes one round, not
    all of them. Returns ``(left, label)`` for every left node.
    """
    e = materialize(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct(), "components-edges")
    labels = materialize(e.select("l").distinct().select("l", F.col("l").alias("label")), "components-labels")
    while True:  # labels only fall, so this ends
        right_min = e.join(labels, "l").groupBy("r").agg(F.min("label").alias("label"))
        hop = e.join(right_min, "r").groupBy("l").agg(F.min("label").alias("hop"))
        nxt = hop.join(labels, "l").select("l", F.least("hop", "label").alias("label"))
        jumped = materialize(
            nxt.alias("a")
            .join(nxt.alias("b"), F.col("a.label") == F.col("b.l"), "left")
            .select(F.col("a.l").alias("l"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")),
            "components-labels",
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "l").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels.select(F.col("l").alias(left), "label")
