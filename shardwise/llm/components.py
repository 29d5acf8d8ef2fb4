"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardwise.llm.storage import Scratch


def find_roots(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every linked vertex but the smallest of its component to that smallest vertex.

    ``links`` holds (v, r) pairs.  Each round points a vertex at its smallest
    neighbour and passes its other neighbours on to that one, which keeps
    connectivity and never adds links.  Once every vertex has one pointer, the
    pointers are shortened until they end at a root.
    """
    links = scratch.table(
        links.select(F.greatest("v", "r").alias("v"), F.least("v", "r").alias("r")).where("v <> r").distinct(), "links"
    )
    while True:
        lowest = F.min("r").over(Window.partitionBy("v"))
        passed = (
            links.withColumn("low", lowest)
            .select(F.when(F.col("r") == F.col("low"), F.col("v")).otherwise(F.col("r")).alias("v"), F.col("low").alias("r"),
                    (F.col("r") != F.col("low")).alias("moved"))
            .groupBy("v", "r").agg(F.max("moved").alias("moved"))
        )
        links = scratch.table(passed, "links")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    pointers = links.select("v", "r")
    while True:
        above = pointers.select(F.col("v").alias("r"), F.col("r").alias("up"))
        pointers = scratch.table(
            pointers.join(above, "r", "left").select("v", F.coalesce("up", "r").alias("r"), F.col("up").isNotNull().alias("moved")),
            "pointers",
        )
        if pointers.where("moved").isEmpty():
            return pointers.select("v", "r")
        pointers = pointers.drop("moved")
