"""Connected components of large sparse graphs, in joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node that each linked node can reach: columns node and component.

    `links` has long columns a and b; their order, repeated rows and links of a
    node to itself do not matter.  Nodes that are the smallest of their component
    are not listed, nor are nodes without links.

    First every node is left with one link to a smaller node: its other smaller
    neighbours are linked to the smallest one instead, which keeps all
    connections and moves links towards smaller nodes.  Then each node follows
    its links to the end, doubling the distance in every round.
    """
    smaller = scratch.write(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .filter("node > to").distinct(), "links-0")
    done = 0
    while smaller.groupBy("node").count().filter("count > 1").limit(1).count():
        least = F.min("to").over(Window.partitionBy("node"))
        moved = (smaller.withColumn("least", least)
                 .select(F.explode(F.array(
                     F.struct("node", F.col("least").alias("to")),
                     F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("link"))
                 .select("link.*").filter("node > to").distinct())
        done += 1
        smaller = scratch.write(moved, f"links-{done}")
        scratch.drop(f"links-{done - 1}")

    while True:
        further = smaller.select(F.col("node").alias("to"), F.col("to").alias("end"))
        done += 1
        after = scratch.write(smaller.join(further, "to", "left").select(
            "node", F.coalesce("end", "to").alias("to"), F.col("end").isNotNull().alias("moved")),
            f"links-{done}")
        scratch.drop(f"links-{done - 1}")
        smaller = after.select("node", "to")
        if not after.filter("moved").limit(1).count():
            return smaller.withColumnRenamed("to", "component")
