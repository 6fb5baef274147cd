"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.session import brief_shuffles, new_run_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    linked = both.where("v > u").join(least, "u")
    return linked.select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them; edges go from the larger node."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    ends = F.explode(F.array("u", "v"))
    linked = edges.join(least, "u").select(ends.alias("u"), F.col("least").alias("v"))
    return linked.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (``u``, ``v``, both long) is connected to.

    Returns ``id`` and ``component`` for every node that has an edge to another
    one, the component's least node left out. Each round writes its edges to the shared
    folder, so a lost executor costs one round at most. A node's neighbours are
    only ever aggregated, never gathered.
    """
    spark = edges.sparkSession
    base, number, state = new_run_dir(spark, "components"), 0, None
    now = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    while True:
        path = f"{base}/{number}"
        with brief_shuffles(spark):
            (now if number == 0 else _small_star(_large_star(now))).write.parquet(path)
        now = spark.read.schema("u long, v long").parquet(path)
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state or summary[0] == 0:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
        number, state = number + 1, summary
