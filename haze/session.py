"""Session helpers: the shared checkpoint folder and lineage cuts."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), or None if unset."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; in local mode a new temporary one is registered when none is set."""
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="haze-"))
        root = checkpoint_root(spark)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for intermediate output of this run."""
    return f"{ensure_checkpoint_root(spark)}/haze-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it back.

    Later jobs then start from the written table instead of recomputing the
    whole lineage, and a lost executor costs a re-read instead of a recompute.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_observed(df: DataFrame, metrics, name: str = "stage"):
    """Like ``materialize``, also returning aggregate ``metrics`` computed while writing.

    The aggregates ride along the write job (``DataFrame.observe``), so they
    cost no extra pass.  Returns ``(frame, {metric name: value})``.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    observation = Observation(name.replace("-", "_"))
    df.observe(observation, *metrics).write.parquet(path)
    return spark.read.parquet(path), observation.get


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Spark SQL settings that hold inside the block; afterwards they are as they were."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
