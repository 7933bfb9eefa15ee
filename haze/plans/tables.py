"""Loading the input tables of a data folder and placing job output."""

from pyspark.sql import DataFrame, SparkSession

from haze.session import scratch_path
from haze.sources.sink import read_sink_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sink_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed wide readings of the ``sink_readings`` table, one row per key."""
    return read_sink_table(table(spark, data_dir, "sink_readings"))


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written output, under the shared checkpoint folder.

    In local mode without a configured folder, a new temporary folder is made
    and registered as the checkpoint folder first.
    """
    return scratch_path(spark, name)
