"""Tables that grow or are repaired by date, and streams that keep late lines and region trends."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from haze.operators.clean import column_stats
from haze.plans.features import engineer_features
from haze.plans.jobs import backtest_forecasts, forecast_new_readings
from haze.schemas import WIDE_SCHEMA
from haze.sources.files import stamp_in_name_order
from haze.sources.lines import parse_lines
from haze.streaming.ingest import read_sink, run_to_sink
from haze.streaming.quarantine import quarantine_late_lines
from haze.streaming.trends import TRENDS, follow_sink, region_trends

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up readings of five days with gaps, spikes, missing values, a NULL region and a late newcomer."""
    r, rows = random.Random(2), []
    for region, first in (("a", 0), ("b", 0), (None, 30), ("new", 80)):
        for hour in range(first, 120):
            if r.random() < 0.8:
                value = None if r.random() < 0.1 else r.choice([r.gauss(40, 5)] * 20 + [400.0])
                rows.append((START + dt.timedelta(hours=hour), region, value, 20.0, None if hour < 24 else r.random()))
    return spark.createDataFrame(rows, WIDE_SCHEMA)


def _files(path):
    return {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def _rows(df):
    return sorted(map(repr, df.collect()))


def _late_lines(spark, count):
    """Made-up landing files of four lines each, some with times long past."""
    r, rows = random.Random(7), []
    for i in range(count * 4):
        at = START + dt.timedelta(minutes=15 * i - (r.randrange(3000) if r.random() < 0.3 else 0))
        stamp = "no time" if r.random() < 0.05 else at.strftime("%Y-%m-%d %H:%M:%S")
        rows.append((i, f"f{i // 4:03d}", f"{stamp},a,PM2.5,{i}"))
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def test_region_trends_go_on_after_a_restart(spark, readings, tmp_dir):
    source, sink, checkpoint = (os.path.join(tmp_dir, x) for x in ("in", "trends", "checkpoint"))
    for day in range(0, 5, 2):
        part = readings.where(F.col("timestamp").between(F.lit(START + dt.timedelta(days=day)), F.lit(START + dt.timedelta(days=day + 2, seconds=-1))))
        part.coalesce(1).write.mode("append").option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(source)
        run_to_sink(region_trends(follow_sink(spark, source)), sink, checkpoint, f"trends_{day}")
    found = {(r.region, r.timestamp): r for r in read_sink(spark, sink, TRENDS).collect()}
    series = {}
    for r in sorted(readings.where("PM2_5 IS NOT NULL").collect(), key=lambda r: r.timestamp):
        series.setdefault(r.region, []).append(r)
    assert len(found) == sum(len(s) - 1 for s in series.values())
    for region, rows in series.items():
        values = [r.PM2_5 for r in rows]
        for i, r in enumerate(rows[:-1]):
            got, window = found[region, r.timestamp], values[max(0, i - 23) : i + 1]
            assert (got.PM2_5_prev, got.PM2_5_next) == (values[i - 1] if i else None, values[i + 1])
            assert got.avg_pm25_24h == pytest.approx(sum(window) / len(window))
            if i:
                assert got.increase_flag == (values[i - 1] < values[i] < values[i + 1])


def test_forecasts_know_only_the_past(spark, readings, tmp_dir):
    features = engineer_features(readings)
    later = features.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 40 DAYS"))
    rows = forecast_new_readings(features, later, os.path.join(tmp_dir, "new")).collect()
    assert len(rows) == features.count() - 4 and os.path.isdir(os.path.join(tmp_dir, "new", "model"))
    least, most = features.agg(F.min("PM2_5"), F.max("PM2_5")).first()
    assert all(least <= r.PM2_5_pred <= most for r in rows)
    months = backtest_forecasts(features.unionByName(later), os.path.join(tmp_dir, "test")).collect()
    assert {(r.region, r.month) for r in months} == {(x, dt.date(2025, 2, 1)) for x in ("a", "b", None, "new")}
    assert sum(r.readings for r in months) == features.count()
