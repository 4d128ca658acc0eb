"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailwx.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``); a component is its smallest node.

    Every round takes the smallest label among neighbours and then the label of
    that label, so long chains shrink by half each time.  Each round is stored.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components"
    )
    while True:
        offered = (
            edges.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("offer"))
        )
        hooked = labels.join(offered, F.col("a") == F.col("node")).select(
            "node", F.least("component", "offer").alias("best"), F.col("component").alias("old")
        )
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        labels = stored(
            hooked.join(jump, F.col("best") == F.col("via"))
            .select("node", F.least("best", "further").alias("component"), "old"),
            "components",
        )
        if labels.where("component <> old").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("old")
