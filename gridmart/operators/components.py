"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmart.session import new_work_dir


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to, for every node of an edge.

    A node may be of any type that can be ordered, structs included. Each round hangs the
    larger neighbours of a node, then the smaller ones, on the smallest of them, until every
    node hangs on its component's smallest node. No node's neighbours are ever gathered in
    one place, and no table of nodes is broadcast. Each round is written to the shared work
    folder, so a lost executor costs at most one round. Edges with a null and edges from a
    node to itself are left out.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")

    def stored(links: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{step}"
        links.where("high > low").distinct().write.parquet(path)
        links = spark.read.parquet(path)
        return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())

    a, b = F.col(left), F.col(right)
    links, state = stored(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull()), 0)
    before, step = None, 0
    while state != before:
        both = links.union(links.select("low", "high")).toDF("at", "to")
        smallest = both.groupBy("at").agg(F.min("to").alias("least"))
        smallest = smallest.select(F.col("at").alias("of"), F.least("at", "least").alias("least"))
        larger = both.where("to > at").join(smallest.hint("merge"), F.col("at") == F.col("of")).select("to", "least").toDF("high", "low")
        roots = larger.groupBy(F.col("high").alias("of")).agg(F.min("low").alias("least"))
        onward = larger.join(roots.hint("merge"), F.col("high") == F.col("of")).select("low", "least").toDF("high", "low")
        before = state
        links, state = stored(roots.toDF("high", "low").union(onward), step := step + 1)
    roots = links.select(F.col("low").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
