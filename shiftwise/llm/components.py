"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the
    smallest node that can be reached.

    In each round a node takes the smallest label among its neighbours, and
    then its label's own label, so long chains shrink by half or more.  Labels
    are written to the shared folder after each round.  Joins only look up one
    label a row, so neither a node with many links nor a large component
    gathers in one task's memory.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")),
                    "labels")
    while True:
        near = (both.join(labels, F.col("a") == F.col("node")).groupBy("b").agg(F.min("component").alias("near")))
        lower = stored(labels.join(near, F.col("node") == F.col("b"))
                       .select("node", F.least("component", "near").alias("component"),
                               F.col("component").alias("before")), "lower")
        if lower.where("component != before").isEmpty():
            return labels
        jump = lower.select(F.col("node").alias("at"), F.col("component").alias("next"))
        labels = stored(lower.join(jump, F.col("component") == F.col("at")).select("node", F.col("next").alias("component")),
                        "labels")
