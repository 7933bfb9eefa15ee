"""Watermarked streaming ingestion of metric lines into a checkpointed CSV sink.

Landing files are read as a stream of text lines, one file per micro-batch
(oldest first, so file modification times give the replay order).  Lines are
parsed, rows without a valid event time are ignored, and a 10-minute
watermark bounds the state of the pivot by ``(timestamp, region)``.  In append
mode a key is written once, after the watermark passes it, and never again,
also across restarts from the checkpoint.  Readers of the sink folder see only
files recorded in its commit log.
"""

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from haze.functions.aqi import classify_aqi
from haze.operators.reshape import pivot_readings
from haze.schemas import LINE_SCHEMA
from haze.session import settings
from haze.sources.lines import line_fields
from haze.sources.files import CSV_TEXT_EXACT
from haze.sources.sink import SINK_TIMESTAMP_FORMAT


#: Settings for streams of many small files on a mounted folder, where a batch takes less time than its
#: bookkeeping: state in one partition, and logs written through the plain file system interface, since the
#: usual one starts several shell commands for each log file there.
SMALL_BATCHES = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.streaming.checkpointFileManagerClass": "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}


def stream_lines(spark: SparkSession, path: str, files_per_trigger: int | None = 1, fmt: str = "text", **options) -> DataFrame:
    """Unbounded ``value`` lines from the files landing in ``path``.

    Other sources (for example ``fmt="socket"`` with host and port options)
    are passed through; they must yield one ``value`` string column.  Without
    ``files_per_trigger`` a micro-batch takes all files that are there.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "text":
        reader = reader.schema(LINE_SCHEMA)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def parse_stream(lines: DataFrame, line: str = "value") -> DataFrame:
    """Typed long readings of the stream; rows without a valid event time are ignored."""
    typed = lines.select(*[e.alias(n) for n, e in line_fields(line).items()])
    return typed.where(F.col("timestamp").isNotNull())


def stream_pivot(long: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Wide readings per exact ``(timestamp, region)``, finalised by the watermark."""
    return pivot_readings(long.withWatermark("timestamp", delay))


def spike_alerts(wide: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Finished wide readings with PM2.5 above ``threshold``, with their AQI category."""
    return wide.where(F.col("PM2_5") > F.lit(threshold)).select(
        "timestamp", "region", "PM2_5", classify_aqi("PM2_5").alias("AQI_Category")
    )


class _DroppedRows(StreamingQueryListener):
    """Adds up rows each micro-batch's stateful operators dropped as late."""

    def __init__(self, query_name: str):
        self.query_name = query_name
        self.dropped = 0
        self.batches = 0
        self.ended = threading.Event()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        if p.name != self.query_name:
            return
        self.batches += 1
        self.dropped += sum(int(op.numRowsDroppedByWatermark or 0) for op in p.stateOperators)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended.set()


@dataclass
class IngestRun:
    """Outcome of one bounded run of a stream into its sink."""

    batches: int
    dropped_by_watermark: int


def run_to_sink(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    query_name: str,
    at_start: dict[str, str] | None = None,
) -> IngestRun:
    """Appends ``df`` to headered CSV under ``sink`` until all available input is done.

    Uses ``Trigger.AvailableNow``, which processes every available file (one
    per micro-batch with the reader above) and then a closing batch that
    emits the keys the final watermark has passed.  ``at_start`` gives Spark
    settings that this stream takes over when it starts; the number of shuffle
    partitions counts on the first start only, since the checkpoint records it.
    """
    spark = df.sparkSession
    listener = _DroppedRows(query_name)
    spark.streams.addListener(listener)
    with settings(spark, at_start or {}):
        query = (
            df.writeStream.format("csv")
            .queryName(query_name)
            .options(**CSV_TEXT_EXACT)
            .option("timestampFormat", SINK_TIMESTAMP_FORMAT)
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
        listener.ended.wait(60)  # the counts of the last batches arrive before this event
    finally:
        spark.streams.removeListener(listener)
    return IngestRun(batches=listener.batches, dropped_by_watermark=listener.dropped)


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The committed rows of a CSV sink folder (the folder, not a glob, so the commit log is honoured)."""
    return (
        spark.read.schema(schema)
        .options(**CSV_TEXT_EXACT)
        .option("timestampFormat", SINK_TIMESTAMP_FORMAT)
        .csv(sink)
    )
