"""SQL over named DataFrames."""

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Runs ``query``, which names each frame in braces by its keyword; the session's own views stay."""
    return spark.sql(query, **frames)
