"""Reports and tables written as files hold what the jobs return."""

import glob
import math
from datetime import datetime, timedelta

from haze.operators.analysis import actual_vs_lagged_series, neighbors, rising_intervals
from haze.plans import jobs
from haze.sources.sink import compact_sink, read_compacted_sink

START = datetime(2024, 5, 1, 22)


def test_rising_intervals_go_on_over_midnight(spark):
    values = [5.0, 5.0, 6.0, 7.0, 8.0, 8.0, 9.0, 1.0, 2.0, 3.0]
    rows = [(START + timedelta(hours=h * 9), region, v) for region in ("a", "A ") for h, v in enumerate(values)]
    found = rising_intervals(neighbors(spark.createDataFrame(rows, "timestamp timestamp, region string, PM2_5 double"))).collect()
    at = lambda h: START + timedelta(hours=h * 9)
    want = [(r, at(a), at(b), b - a + 1, values[a], values[b]) for r in ("A ", "a") for a, b in ((1, 4), (7, 9))]
    assert sorted(map(tuple, found)) == want


def test_compacted_sink_keeps_every_row(spark, tmp_dir):
    rows = [(START + timedelta(minutes=m), f" r{m}", float(m), None, 1.0, True) for m in range(300)]
    rows += [rows[0], (None, None, None, None, None, True), (START, "", math.nan, -200.0, 0.0, True), (START, "x", 1.0, 1.0, 1.0, False)]
    schema = "timestamp timestamp, region string, PM2_5 double, temperature double, humidity double, committed boolean"
    compact_sink(spark.createDataFrame(rows, schema), f"{tmp_dir}/table", rows_per_file=150)
    back = read_compacted_sink(spark, f"{tmp_dir}/table").collect()
    assert sorted(str(tuple(r)[:5]) for r in back) == sorted(str(r[:5]) for r in rows if r[5])
    assert all(r.date == (r.timestamp and r.timestamp.date()) for r in back)
    assert len(glob.glob(f"{tmp_dir}/table/date=2024-05-01/*.parquet")) == 1


def test_series_are_dealt_out_before_readings_become_several_rows(spark):
    rows = [(START + timedelta(hours=h), r, float(h), h - 1.0) for h in (3, 1, 2, 1) for r in ("b", "a")]
    series = actual_vs_lagged_series(spark.createDataFrame(rows, "timestamp timestamp, region string, PM2_5 double, PM2_5_lag1 double"))
    plan = series._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and plan.index("Generate") < plan.index("rangepartitioning")
    keys = [(r.timestamp, r.region, r.series) for r in series.collect()]
    assert len(keys) == 16 and keys == sorted(keys)
