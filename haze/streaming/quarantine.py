"""Lines that come too late for the stream, kept with the watermark that they missed.

The watermark rule counts landing files one by one, however many of them a
micro-batch takes.  Every batch notes the newest event times so far, from which the
next one goes on.  A batch writes into folders of its own number, so one that runs
again replaces what it wrote and adds no line twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.session import materialize
from haze.sources.files import path_exists
from haze.sources.lines import line_fields
from haze.streaming.watermark import file_watermarks

#: Stands for all landing files before the last one; its name sorts before any other.
EARLIER = ""


def quarantine_late_lines(lines: DataFrame, path: str, checkpoint: str, delay_minutes: int = 10) -> None:
    """Streams ``lines`` (``line_id, file_name, line``) and writes the late ones under ``path`` until all are read.

    Landing files must arrive in the order of their names, and each within one
    micro-batch.  A line is late if its time is at or before the newest one of all
    files before the previous file, less the delay.
    """
    def keep_late(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        timed = materialize(batch.select("line_id", "file_name", "line", line_fields("line")["timestamp"].alias("timestamp")), "timed-lines")
        newest = timed.groupBy("file_name").agg(F.max("timestamp").alias("timestamp"))
        if path_exists(spark, f"{path}/newest"):
            noted = spark.read.parquet(f"{path}/newest").where(F.col("batch") < number)
            last = noted.agg(F.max("batch")).first()[0]
            newest = newest.unionByName(noted.where(F.col("batch").eqNullSafe(F.lit(last))).drop("batch"))
        newest = materialize(newest, "newest")
        marks = file_watermarks(newest, delay_minutes)
        late = timed.join(marks, "file_name").where(F.col("timestamp") <= F.col("watermark"))
        write = lambda rows, to: rows.withColumn("batch", F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{path}/{to}")
        write(late, "late")
        top = newest.agg(F.max("file_name").alias("file_name"), F.max_by("timestamp", "file_name").alias("timestamp"))
        rest = newest.join(top.select("file_name"), "file_name", "left_anti").agg(F.lit(EARLIER).alias("file_name"), F.max("timestamp").alias("timestamp"))
        write(top.unionByName(rest).where("file_name IS NOT NULL").coalesce(1), "newest")

    query = lines.writeStream.foreachBatch(keep_late).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The late lines kept under ``path``."""
    schema = "line_id long, file_name string, line string, timestamp timestamp, watermark timestamp, batch int"
    return spark.read.schema(schema).parquet(f"{path}/late").drop("batch")
