"""Bucketed ordered windows equal plain Spark windows, and keep dense series off one task."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from haze.operators import sequence as S

UTC = dt.timezone.utc


def _series(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for region in ["dense", "sparse", "mid", None]:
        t = dt.datetime(2025, 1, 1, tzinfo=UTC)
        n = 400 if region == "dense" else 80
        for _ in range(n):
            step = 1 if region == "dense" else rnd.choice([30, 60, 60, 600, 3000])
            t += dt.timedelta(minutes=step, microseconds=rnd.choice([0, 0, 1]))
            v = None if rnd.random() < 0.1 else round(rnd.uniform(0, 200), 1)
            rows.append((t, region, v))
    return spark.createDataFrame(rows, "timestamp timestamp, region string, PM2_5 double")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(a)))


@pytest.mark.parametrize("seed,bucket", [(1, 3600), (2, 86400), (3, 600)])
def test_bucketed_windows_equal_plain_windows(spark, seed, bucket):
    df = _series(spark, seed)
    w = Window.partitionBy("region").orderBy("timestamp")
    plain = df.withColumns({
        "p": F.lag("PM2_5").over(w),
        "n": F.lead("PM2_5").over(w),
        "r": F.avg("PM2_5").over(w.rowsBetween(-23, 0)),
        "t": F.avg("PM2_5").over(
            Window.partitionBy("region").orderBy(F.unix_micros("timestamp")).rangeBetween(-(86_400_000_000 - 1), 0)),
    })
    mine = S.neighbor_values(df, "PM2_5", prev="p", nxt="n", bucket_seconds=bucket)
    mine = S.rolling_mean_rows(mine, "PM2_5", out="r", bucket_seconds=bucket)
    mine = S.rolling_mean_time(mine, "PM2_5", out="t", bucket_seconds=max(bucket, 3600))
    a = {(r.timestamp, r.region): r for r in plain.collect()}
    b = {(r.timestamp, r.region): r for r in mine.collect()}
    assert a.keys() == b.keys()
    bad = [(k, c) for k in a for c in "pnrt" if not _close(a[k][c], b[k][c])]
    assert not bad, bad[:5]


def test_global_lag_orders_by_time_then_region(spark):
    df = _series(spark, 4)
    plain = {(r.timestamp, r.region): r.l for r in df.withColumn("l", F.lag("PM2_5").over(Window.orderBy("timestamp", "region"))).collect()}
    mine = {(r.timestamp, r.region): r.PM2_5_lag1 for r in S.lag_feature(df, bucket_seconds=1800).collect()}
    assert all(_close(plain[k], mine[k]) for k in plain)


def test_top_k_per_group(spark):
    df = _series(spark, 5).where(F.col("PM2_5").isNotNull())
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("region").orderBy(F.desc("PM2_5"), "timestamp"))).where("rank <= 10")
    mine = S.top_k_per_group(df, 10, bucket_seconds=3600)
    key = ["region", "rank", "PM2_5", "timestamp"]
    assert sorted(map(tuple, plain.select(key).collect()), key=str) == sorted(map(tuple, mine.select(key).collect()), key=str)


def test_no_window_partitions_by_series_alone(spark):
    df = _series(spark, 6)
    plan = S.rolling_mean_rows(df, "PM2_5")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for line in plan.splitlines():
        if "Window [" in line and "avg(" in line:
            assert "__bucket" in line


def test_dense_series_is_spread_over_tasks(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    dense = [(start + dt.timedelta(minutes=m), "dense", float(m % 97)) for m in range(0, 20 * 1440, 5)]
    sparse = [(start + dt.timedelta(hours=h), f"r{h % 5}", float(h % 13)) for h in range(0, 20 * 24)]
    df = spark.createDataFrame(dense + sparse, "timestamp timestamp, region string, PM2_5 double")
    # Tiny data would otherwise be merged into one partition by adaptive coalescing.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = S.rolling_mean_rows(df, "PM2_5", bucket_seconds=86_400).withColumn("task", F.spark_partition_id())
        per_task = out.where(F.col("region") == "dense").groupBy("task").count().collect()
    finally:
        spark.conf.set(key, before)
    assert len(per_task) >= 4
    assert max(r["count"] for r in per_task) < 0.6 * len(dense)
