"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qadump.workspace import stage


def components(links: DataFrame, folder: str) -> DataFrame:
    """Rows (id, component) for every id in links (a, b); component is the smallest id reachable.

    In each round an id takes the smallest label among its neighbours and then
    that label's own label, so long chains shrink fast.  Rounds are written to
    folder; only the number of changed labels reaches Spark's driver.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), f"{folder}/links")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")), f"{folder}/labels0")
    step = 0
    while True:
        step += 1
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        lower = stage(lower, f"{folder}/near{step}")
        jump = lower.select(F.col("id").alias("at"), F.col("component").alias("next"))
        found = stage(
            lower.join(jump, lower["component"] == jump["at"]).select("id", "old", F.least("component", "next").alias("component")),
            f"{folder}/labels{step}",
        )
        labels = found.select("id", "component")
        if found.where("old != component").isEmpty():
            return labels
