"""CSV, text and Parquet readers and writers at the edges of the jobs."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.operators.sequence import number_rows
from haze.session import materialize

#: CSV options that keep text exactly as written: a header line, and no
#: trimming of leading or trailing spaces, which Spark applies by default.
CSV_TEXT_EXACT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


#: Times with microseconds, as the stream's sink writes them.
CSV_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


#: Settings under which text and CSV files are written with gzip; Spark reads such files as it reads others.
COMPRESSED_TEXT = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.GzipCodec",
}


def scan_csv(spark: SparkSession, path, schema=None) -> DataFrame:
    """Headered CSV from a file, folder or glob; declared schema when given, inferred otherwise."""
    reader = spark.read.options(**CSV_TEXT_EXACT, **CSV_TIMES)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Headered CSV; ``mode="errorifexists"`` refuses to touch an existing path."""
    df.write.mode(mode).options(**CSV_TEXT_EXACT, **CSV_TIMES).csv(path)


def export_ordered_csv(df: DataFrame, path: str, order_by, single_file: bool = False, mode: str = "overwrite") -> None:
    """Headered CSV sorted by ``order_by``; part files follow the sort order.

    ``single_file`` merges the sorted output into one file and should only be
    used for report-sized tables.
    """
    out = df.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).options(**CSV_TEXT_EXACT, **CSV_TIMES).csv(path)


def export_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes ``df`` as Parquet."""
    df.write.mode(mode).parquet(path)


def export_predictions_parquet(df: DataFrame, path: str, prediction: str = "PM2_5_pred") -> bool:
    """Writes ``timestamp, region, PM2_5, <prediction>`` as Parquet if the prediction column exists.

    Returns whether anything was written.
    """
    if prediction not in df.columns:
        return False
    export_parquet(df.select("timestamp", "region", "PM2_5", prediction), path)
    return True


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its Hadoop file system."""
    _, p, fs = _filesystem(spark, path)
    return bool(fs.exists(p))


def stamp_in_name_order(spark: SparkSession, folder: str, prefix: str = "part-") -> int:
    """Gives the files of ``folder`` that this job wrote increasing modification times in name order.

    A file stream source takes files oldest first, so this makes a stream read
    the batch files in the order of their names.  Returns the number of files.
    """
    jvm, p, fs = _filesystem(spark, folder)
    names = sorted(
        s.getPath().toString() for s in fs.listStatus(p) if s.isFile() and s.getPath().getName().startswith(prefix)
    )
    base = int(time.time() * 1000) - 1000 * (len(names) + 1)
    for i, name in enumerate(names):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(name), base + 1000 * i, -1)
    return len(names)


def write_line_batches(lines: DataFrame, path: str, order_by, max_lines: int = 100, line: str = "line", files_per_task: int = 500) -> None:
    """Writes ``line`` as headerless text files of exactly ``max_lines`` lines, only the last shorter, into a new folder.

    The number of a line in ``order_by`` over the whole table decides its file.
    Each task writes ``files_per_task`` files in a row (at most 900, as their
    three-digit counter must sort), so file names sort in line order.  The folder must not exist yet.
    """
    numbered = materialize(number_rows(lines, order_by, "__number").select(F.col(line).alias("value"), "__number"), "numbered-lines")
    per_task = max_lines * files_per_task
    tasks = max(1, -(-numbered.count() // per_task))
    task = F.floor((F.col("__number") - 1) / per_task).cast("int")
    ordered = numbered.repartitionById(tasks, task).sortWithinPartitions("__number").select("value")
    ordered.write.mode("errorifexists").option("maxRecordsPerFile", max_lines).text(path)
