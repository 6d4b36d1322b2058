"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.session import materialize


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """``id, component``: the smallest id reachable over ``a, b`` links, for every linked id.

    Each round gives an id its neighbours' smallest label, then that label's own
    label, so rounds grow with the logarithm of a chain's length. Every round
    is written to the shared folder and only a count reaches the driver.
    """
    both = materialize(links.where("a != b").select("a", "b").union(links.where("a != b").select("b", "a")).distinct(), f"{name}-links")
    labels = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")), f"{name}-labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        after = (labels.join(jump, "component", "left").join(near, "id", "left")
                 .select("id", F.least("component", "further", "near").alias("component"), F.col("component").alias("was")))
        after = materialize(after, f"{name}-labels")
        if after.where("component != was").isEmpty():
            return after.select("id", "component")
        labels = after.select("id", "component")
