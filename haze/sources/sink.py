"""Wide readings left by the streaming CSV sink.

A file sink records the files of each finished micro-batch in its
``_spark_metadata`` log.  Reading the folder itself lets Spark consult that log,
so files from unfinished attempts are never seen; a file glob would read them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haze.functions.calendar import utc_date
from haze.functions.parsing import nan_to_null
from haze.sources.files import CSV_TEXT_EXACT
from haze.schemas import KEY, MEASURES, WIDE_SCHEMA

#: Timestamp layout of the sink CSV files, kept to the microsecond.
SINK_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def sink_csv_schema() -> T.StructType:
    """Declared schema of the sink CSV files."""
    return WIDE_SCHEMA


def latest_readings(df: DataFrame, measures=MEASURES, keys=KEY) -> DataFrame:
    """One row per key: NaN counts as NULL and each measure is the key's maximum value."""
    return df.groupBy(*keys).agg(*[F.max(nan_to_null(c)).alias(c) for c in measures])


def read_sink_table(sink: DataFrame) -> DataFrame:
    """Committed wide readings from a table of sink rows carrying ``committed``.

    Rows of unfinished attempts are ignored, even for keys found nowhere else;
    exact and corrected repeats collapse to one row per key.
    """
    return latest_readings(sink.where(F.col("committed")).select(*KEY, *MEASURES))


def read_sink_folder(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Committed wide readings of a sink folder, read through its commit log with a declared schema."""
    raw = (
        spark.read.schema(schema or sink_csv_schema())
        .options(**CSV_TEXT_EXACT)
        .option("timestampFormat", SINK_TIMESTAMP_FORMAT)
        .csv(path)
    )
    return latest_readings(raw)


def uncommitted_sink_files(sink: DataFrame) -> DataFrame:
    """Sink files holding rows of unfinished attempts, for cleanup.

    ``rows`` counts those rows (repeats included) and ``new_keys`` the distinct
    keys among them that no committed row has anywhere.
    """
    loose = sink.where(~F.col("committed"))
    committed_keys = sink.where(F.col("committed")).select(*KEY).distinct()
    rows = loose.groupBy("sink_file").agg(F.count(F.lit(1)).alias("rows"))
    fresh = (
        loose.select("sink_file", *KEY)
        .distinct()
        .join(committed_keys, list(KEY), "left_anti")
        .groupBy("sink_file")
        .agg(F.count(F.lit(1)).alias("new_keys"))
    )
    return rows.join(fresh, "sink_file", "left").select(
        "sink_file", "rows", F.coalesce("new_keys", F.lit(0)).cast("long").alias("new_keys")
    )


def compact_sink(sink: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Writes the committed rows of ``sink`` unchanged as Parquet by UTC date into the new folder ``path``.

    A date has one file, or one for each ``rows_per_file`` rows if it has more.
    """
    kept = sink.where(F.col("committed")).select(*KEY, *MEASURES, utc_date("timestamp").alias("date"))
    files = kept.groupBy(F.col("date").alias("__date")).agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).alias("__files"))
    dealt = kept.join(files, F.col("date").eqNullSafe(F.col("__date")))
    part = F.pmod(F.xxhash64(*KEY, *MEASURES), F.col("__files")).alias("__part")
    dealt.select(*kept.columns, part).repartition("date", "__part").drop("__part").write.partitionBy("date").parquet(path)


def read_compacted_sink(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``compact_sink`` wrote."""
    schema = T.StructType([*WIDE_SCHEMA.fields, T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(path)
