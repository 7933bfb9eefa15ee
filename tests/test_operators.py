"""Small operators: vendor CSV reading, sentinels, casting, views and conditional exports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from haze.operators.clean import cast_readings, drop_incomplete, null_sentinels
from haze.plans.sink_queries import daily_averages
from haze.plans.views import sql_over_views
from haze.sources.files import export_predictions_parquet

UTC = dt.timezone.utc


def _vendor_file(folder):
    # Made-up vendor export for the tests.
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "station.csv"), "w") as f:
        f.write("Date ;Time;CO(GT);NOx(ppb);NO2(ppb); T ;RH;P(hPa);Battery(V);;\n")
        f.write("10/03/2025;18.00.00;2,6;1;1;13,6;48,9;1;1;;\n")
        f.write("10/03/2025;19.00.00;-200;1;1;13,3;47,7;1;1;;\n")
        f.write(";;;;;;;;;;\n")


def test_sentinels_incomplete_and_casts(spark):
    df = spark.createDataFrame(
        [("2025-01-01T10:00:00Z", "A", "-200", "1.5", "NaN"), ("not a time", "A", "3", "x", "4")],
        "timestamp string, region string, PM2_5 string, temperature string, humidity string")
    typed = cast_readings(df).orderBy(F.col("timestamp").asc_nulls_last()).collect()
    assert typed[0].timestamp == dt.datetime(2025, 1, 1, 10, 0) and typed[0].humidity is None
    assert typed[1].timestamp is None and typed[1].temperature is None and typed[1].PM2_5 == 3.0
    cleaned = null_sentinels(cast_readings(df), ["PM2_5"], -200.0)
    assert [r.PM2_5 for r in cleaned.orderBy("PM2_5").collect()] == [None, 3.0]
    assert drop_incomplete(cleaned).count() == 0
    assert drop_incomplete(cleaned, ["region"]).count() == 2


def test_sql_over_views(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 3.0), ("B", 2.0)], "region string, avg_pm25_24h double")
    df.limit(0).createOrReplaceTempView("means")  # the session's own view of that name stays
    query = "SELECT region, max(avg_pm25_24h) AS worst FROM {means} GROUP BY region ORDER BY worst DESC"
    rows = sql_over_views(spark, query, means=df).collect()
    assert spark.table("means").count() == 0
    assert [tuple(r) for r in rows] == [("A", 3.0), ("B", 2.0)]


def test_predictions_export_only_with_the_column(spark, tmp_dir):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, tzinfo=UTC), "A", 1.0)], "timestamp timestamp, region string, PM2_5 double")
    assert not export_predictions_parquet(df, os.path.join(tmp_dir, "none"))
    assert not os.path.exists(os.path.join(tmp_dir, "none"))
    scored = df.withColumn("PM2_5_pred", F.lit(2.0))
    assert export_predictions_parquet(scored, os.path.join(tmp_dir, "p"))
    assert spark.read.parquet(os.path.join(tmp_dir, "p")).columns == ["timestamp", "region", "PM2_5", "PM2_5_pred"]


def test_averages_need_no_join(spark, sf01):
    plan = daily_averages(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Join" not in plan and "Window" not in plan
