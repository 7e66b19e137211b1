"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has the columns a and b. Nodes are moved to the smallest of
    their neighbours in turns, until every node is linked with its smallest
    one alone; that takes a few more turns for a graph ten times as deep. No
    step gathers a node's neighbours in one place. Each turn is written to
    the shared checkpoint folder. Nodes without links have no row.
    """
    spark = links.sparkSession
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        path = work_path(spark, "components")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        found = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
