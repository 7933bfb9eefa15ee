"""Column names and declared schemas shared by every stage."""

from pyspark.sql import types as T

#: Wide measure columns, in the order every table carries them.
MEASURES = ("PM2_5", "temperature", "humidity")

#: Stream metric name for each wide measure column.
METRIC_OF_MEASURE = {"PM2_5": "PM2.5", "temperature": "temperature", "humidity": "humidity"}

#: Key of a wide reading.
KEY = ("timestamp", "region")

#: Missing-value marker written by vendor stations.
VENDOR_MISSING = -200.0

#: Missing-value marker written in the archive.
ARCHIVE_MISSING = -999.0

#: Archive parameter names that feed the wide measures.
ARCHIVE_PARAMETER_OF_MEASURE = {"PM2_5": "pm25", "temperature": "temperature", "humidity": "relativehumidity"}

WIDE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("PM2_5", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)

LONG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

#: Schema of the text line stream (one raw line per row).
LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

FEATURE_COLUMNS = (
    "timestamp",
    "region",
    "PM2_5",
    "temperature",
    "humidity",
    "PM2_5_zscore",
    "temperature_zscore",
    "humidity_zscore",
    "date",
    "hour",
    "PM2_5_lag1",
    "PM2_5_rate_change",
)

#: Columns of one archive CSV file, in file order.
ARCHIVE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("sensors_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

#: Model feature columns, in vector order.
MODEL_FEATURES = ("PM2_5_lag1", "temperature", "PM2_5_rate_change", "humidity", "hour")
