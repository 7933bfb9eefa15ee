"""Means and trends of every region while its readings come in.

The input is a stream of finished wide readings, such as the sink of the line
stream, where a region's readings arrive in time order.  Each region keeps its last
24 readings as state, so that no reading is read again.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.operators.analysis import trend_increase
from haze.schemas import VENDOR_MISSING, WIDE_SCHEMA
from haze.sources.files import CSV_TEXT_EXACT
from haze.sources.sink import SINK_TIMESTAMP_FORMAT

READINGS = 24
TRENDS = "timestamp timestamp, region string, PM2_5_prev double, PM2_5 double, PM2_5_next double, increase_flag int, avg_pm25_24h double"


def follow_sink(spark: SparkSession, sink: str, files_per_trigger: int | None = None) -> DataFrame:
    """The wide readings of a sink folder as a stream, in the order in which its commit log lists the files."""
    reader = spark.readStream.schema(WIDE_SCHEMA).options(**CSV_TEXT_EXACT).option("timestampFormat", SINK_TIMESTAMP_FORMAT)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(sink)


def _follow_region(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Rows for all readings but the newest, which waits in the state for the next one."""
    new = pd.concat(list(batches)).sort_values("at")
    waiting, earlier = state.get if state.exists else (None, [])
    times = [*([waiting] if earlier else []), *new["at"].tolist()]
    values = np.array([*earlier, *new["value"]])
    first = len(values) - len(times)
    places = range(first, len(values) - 1)
    state.update((times[-1], values[-READINGS:].tolist()))
    yield pd.DataFrame({
        "at": times[:-1],
        "region": [key[0]] * len(places),
        "PM2_5_prev": [values[i - 1] if i else None for i in places],
        "PM2_5": values[first:-1],
        "PM2_5_next": values[first + 1 :],
        "avg_pm25_24h": [values[max(0, i + 1 - READINGS) : i + 1].mean() for i in places],
    }).astype({"PM2_5_prev": "float64", "avg_pm25_24h": "float64"})


def region_trends(wide: DataFrame) -> DataFrame:
    """Each reading of the stream ``wide`` with its neighbours, rising flag and the mean of 24 readings up to it.

    A row is given once, when the region's next reading is there.  Readings without
    PM2.5 are left out.  A NULL region is a region of its own.
    """
    known = wide.where(F.col("PM2_5").isNotNull() & ~F.isnan("PM2_5") & (F.col("PM2_5") != VENDOR_MISSING))
    rows = known.select("region", F.unix_micros("timestamp").alias("at"), F.col("PM2_5").alias("value"))
    followed = rows.groupBy("region").applyInPandasWithState(
        _follow_region,
        "at long, region string, PM2_5_prev double, PM2_5 double, PM2_5_next double, avg_pm25_24h double",
        "at long, earlier array<double>",
        "append",
        "NoTimeout",
    )
    timed = trend_increase(followed.withColumn("timestamp", F.timestamp_micros("at")))
    return timed.select("timestamp", "region", "PM2_5_prev", "PM2_5", "PM2_5_next", "increase_flag", "avg_pm25_24h")
