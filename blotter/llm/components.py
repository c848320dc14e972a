"""Connected components of a graph given as pairs, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns a, b): node, component (its smallest node).

    Each round gives a node the smallest label around it and then that label's own
    label, which halves the distances; stars settle in two or three rounds.
    """
    ways = stored(links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                               .alias("way")).select(F.col("way.a").alias("node"), F.col("way.b").alias("other")), "links")
    labels = stored(ways.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        around = (ways.join(labels.withColumnRenamed("node", "other"), "other")
                  .groupBy("node").agg(F.min("component").alias("near")))
        nearest = labels.join(around, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        now = stored(nearest.join(jump, "component").select("node", "old", F.least("component", "beyond").alias("component")), "components")
        labels = now.select("node", "component")
        if now.filter("component != old").isEmpty():
            return labels
