"""Connected components of a graph given as a table of links.

Each round maps every node to the smallest node among itself and its
neighbours and contracts the links accordingly.  Only local minima survive a
round, so at least half of the linked nodes disappear each time and the loop
ends after a logarithmic number of rounds, when no link is left.  Links and
labels stay distributed, also in the joins, which would otherwise send a table
through the driver in every round.  Each round is cut with a checkpoint so that
a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b); label is the smallest node of its component.

    Links are undirected and may repeat; links with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    links = links.where("a <> b")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("v")).agg(F.least(F.col("v"), F.min("b")).alias("to")).checkpoint()
        labels = (
            labels.join(step.hint("merge"), F.col("label") == F.col("v"), "left")
            .select("node", F.coalesce("to", "label").alias("label"))
            .checkpoint()
        )
        first, second = step.toDF("a", "a_to"), step.toDF("b", "b_to")
        links = (
            links.join(first.hint("merge"), "a").join(second.hint("merge"), "b").where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
            .distinct()
            .checkpoint()
        )
    return labels
