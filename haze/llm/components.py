"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.session import materialize_observed


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` (the smallest node reachable) for every linked node.

    Alternates large-star and small-star steps until the links stop changing.
    A large star links the larger neighbours of a node to the smallest one, a
    small star the smaller ones; both only take minima and joins, so a node
    with many links is pre-reduced and its join can be split.  Links with a null
    end and links of a node to itself say nothing; a table without other
    links gives no rows.
    """
    a, b = F.col(left), F.col(right)
    links = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    checks = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "to")).alias("sum")]
    links, state = materialize_observed(links, checks, "links")
    while state["n"]:
        before = state
        links, state = materialize_observed(_small_star(_large_star(links)), checks, "links")
        if state == before:
            break
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.withColumnRenamed("to", "component").unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where(F.col("to") > F.col("node")).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = links.join(least, "node").where(F.col("to") != F.col("least"))
    return moved.select(F.col("to").alias("node"), F.col("least").alias("to")).unionByName(least.withColumnRenamed("least", "to")).distinct()
