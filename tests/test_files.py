"""File sources and sinks: the gzip archive, vendor files, line batches, CSV round trips."""

import csv
import gzip
import io
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from haze.sources.files import export_ordered_csv, scan_csv, write_csv, write_line_batches

HEADER = "location_id,sensors_id,location,datetime,lat,lon,parameter,units,value\n"


def _gz(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write(HEADER + "".join(rows))


def test_csv_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(1, "a", 2.5), (2, None, None)], "id int, s string, v double")
    path = os.path.join(tmp_dir, "out")
    write_csv(df, path)
    back = scan_csv(spark, path, schema="id int, s string, v double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    with pytest.raises(Exception):
        write_csv(df, path, mode="errorifexists")
    assert scan_csv(spark, path).where(F.col("id") == 1).count() == 1


def test_csv_keeps_microseconds(spark, tmp_dir):
    df = spark.sql("SELECT timestamp'2025-01-01 10:00:00.123456' AS timestamp, 1.5D AS PM2_5")
    write_csv(df, os.path.join(tmp_dir, "a"))
    export_ordered_csv(df, os.path.join(tmp_dir, "b"), ["timestamp"])
    for name in "ab":
        assert scan_csv(spark, os.path.join(tmp_dir, name), df.schema).collect() == df.collect()


def test_only_the_last_of_many_batch_files_is_short(spark, tmp_dir):
    lines = spark.range(120_037).select((-F.col("id")).alias("at"), F.concat(F.lit("line "), F.col("id").cast("string")).alias("line"))
    out = os.path.join(tmp_dir, "batches")
    write_line_batches(lines, out, ["at"])
    files = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    written = [open(os.path.join(out, f)).read().splitlines() for f in files]
    assert [len(w) for w in written] == [100] * 1200 + [37]
    assert [x for w in written for x in w] == [f"line {i}" for i in reversed(range(120_037))]
