"""Shards of equal bytes by a k-d tree over document measures.

A node of the tree is split across its widest measure, at the point that gives
each side its share of the bytes, until every leaf is one shard.  Documents of a
shard are thus alike in length and make-up, while shards are equally large.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.llm.running import with_running_total
from haze.session import materialize


def split_into_shards(rows: DataFrame, measures: list[str], size_col: str, ties: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Shards differ in size by about one row.  The width of a measure is its
    range in a node divided by its range in the whole table.  Rows of equal
    measure are ordered by ``ties``, so a group of equal rows is only
    parted where a shard is full.  Nulls in a measure come first.  A table with
    fewer rows than shards leaves some empty.
    """
    wanted = [c for c in rows.columns if c not in ("shard", "slot")]
    nodes, rows = {0: shards}, rows.select(*wanted).withColumn("shard", F.lit(0))
    scale = None
    while any(n > 1 for n in nodes.values()):
        ranges = [F.struct(F.min(m), F.max(m)).alias(m) for m in measures]
        found = {r["shard"]: r for r in rows.groupBy("shard").agg(F.sum(size_col).alias("__bytes"), *ranges).collect()}
        width = lambda r, m: (r[m][1] or 0) - (r[m][0] or 0)
        scale = scale or {m: max([width(r, m) for r in found.values()] or [0]) or 1 for m in measures}
        widest = {s: max(measures, key=lambda m: width(r, m) / scale[m]) for s, r in found.items()}
        # One pass orders every node by its own widest measure.
        value, left = F.lit(None).cast("double"), F.lit(None).cast("double")
        for s, n in nodes.items():
            if n > 1 and s in found:
                value = F.when(F.col("shard") == s, F.col(widest[s]).cast("double")).otherwise(value)
                left = F.when(F.col("shard") == s, F.lit(found[s]["__bytes"] * (n // 2) / n)).otherwise(left)
        placed = with_running_total(rows.withColumn("__value", value), ["shard"], ["__value", *ties], size_col, "__upto")
        right = F.col("__upto") - F.col(size_col) / 2 > left
        step = F.lit(0)
        for s, n in nodes.items():
            step = F.when(F.col("shard") == s, F.lit(n // 2)).otherwise(step)
        rows = materialize(placed.withColumn("shard", F.when(right, F.col("shard") + step).otherwise(F.col("shard"))).drop("__value", "__upto"), "nodes")
        nodes = {k: v for s, n in nodes.items() for k, v in ([(s, n // 2), (s + n // 2, n - n // 2)] if n > 1 else [(s, n)])}
    counted = with_running_total(rows.withColumn("__one", F.lit(1)), ["shard"], ties, "__one", "slot")
    return counted.withColumn("slot", F.col("slot").cast("long") - 1).drop("__one")
