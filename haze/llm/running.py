"""Running totals over whole tables, without a task that sees all rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haze.session import materialize


def with_running_total(rows: DataFrame, group: list[str], order: list[str], value: str, name: str, equals_together: bool = False) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the group's rows up to each row in ``order``.

    Rows are range-partitioned by group and order and written once, so the
    slices stay as they are.  Each slice takes its own running total and adds
    the totals of the slices before it, of which there is one row for each
    slice and group.  Rows equal in ``order`` follow each other in any order, or
    with ``equals_together`` all get the total that includes them all.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(parts, *group, *order).withColumn("__slice", F.spark_partition_id())
    dealt = materialize(dealt, "slices")
    totals = dealt.groupBy(*group, "__slice").agg(F.sum(value).alias("__total"))
    earlier = Window.partitionBy(*group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    keys = [F.col(g).alias(f"__of_{g}") for g in group]
    before = totals.select(*keys, F.col("__slice").alias("__of"), F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*group, "__slice").orderBy(*order)
    within = within.rangeBetween(Window.unboundedPreceding, 0) if equals_together else within.rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("__slice") == F.col("__of")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"__of_{g}"))
    local = dealt.withColumn(name, F.sum(value).over(within))
    return local.join(before, same).withColumn(name, F.col(name) + F.col("__before")).select(*rows.columns, name)
