"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.storage import written


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a``, ``b`` of one
    orderable type): the smallest node that can be reached.

    Each pass takes the smallest label among a node and its neighbours, then
    the label of that label, so long chains halve. Every pass is written as a
    table in ``folder``; only the number of changed labels reaches the driver.
    """
    both = written(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), f"{folder}/links"
    )
    labels = written(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        .select("node", F.least("node", "near").alias("label"), F.lit(True).alias("changed")),
        f"{folder}/labels-0",
    )
    done = 0
    while labels.where("changed").limit(1).count():
        done += 1
        near = both.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("near")
        )
        step = labels.select("node", F.col("label").alias("before")).join(near, "node").select(
            "node", "before", F.least("before", "near").alias("now")
        )
        jump = labels.select(F.col("node").alias("now"), F.col("label").alias("onward"))
        labels = written(
            step.join(jump, "now").select("node", F.col("onward").alias("label"), (F.col("onward") != F.col("before")).alias("changed")),
            f"{folder}/labels-{done}",
        )
    return labels.select("node", "label")
