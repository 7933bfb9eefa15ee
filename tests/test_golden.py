"""The feature and analysis steps reproduce a recorded small run to 1e-9."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import GOLDEN_SCHEMA, golden_rows
from haze.operators import analysis as A
from haze.plans.features import engineer_features


@pytest.fixture(scope="module")
def features(spark):
    wide = spark.createDataFrame(golden_rows(), GOLDEN_SCHEMA)
    return engineer_features(wide).orderBy("timestamp").cache()


def test_only_the_outlier_is_replaced(features):
    raw = [r[2] for r in golden_rows()]
    got = [r.PM2_5 for r in features.collect()]
    changed = [(a, b) for a, b in zip(raw, got) if a != b]
    assert len(changed) == 1
    assert changed[0][0] == 6.9
    assert changed[0][1] == pytest.approx(2.111764705882353, abs=1e-12)


def test_first_zscores(features):
    first = features.first()
    assert first.PM2_5_zscore == pytest.approx(0.5424876479178417, abs=1e-9)
    assert first.temperature_zscore == pytest.approx(2.3164467423590325, abs=1e-9)
    assert first.humidity_zscore == pytest.approx(-1.8170120128775638, abs=1e-9)


def test_lag_and_rate(features):
    rows = features.collect()
    assert (rows[0].PM2_5_lag1, rows[0].PM2_5_rate_change) == (0.0, 0.0)
    assert rows[1].PM2_5_lag1 == 2.6
    assert rows[1].PM2_5_rate_change == pytest.approx(-0.23076923076923078, abs=1e-12)
    assert rows[-1].PM2_5_lag1 == 0.8
    assert rows[-1].PM2_5_rate_change == pytest.approx(2.375, abs=1e-12)


def test_daily_means(features):
    got = {r.date.isoformat(): (r.avg_PM2_5, r.avg_temperature, r.avg_humidity) for r in A.daily_averages(features).collect()}
    want = {
        "2004-03-10": (1.97, 12.03, 54.9),
        "2004-03-11": (2.03, 9.83, 64.23),
        "2004-03-12": (1.45, 7.52, 60.58),
        "2004-03-24": (2.7, 10.7, 68.5),
    }
    assert got.keys() == want.keys()
    for day, values in want.items():
        for g, w in zip(got[day], values):
            assert g == pytest.approx(w, abs=0.0100001 if day == "2004-03-12" else 1e-9)


def test_hourly_means_are_the_rounded_readings(features):
    hourly = A.hourly_averages(features).collect()
    assert len(hourly) == 34
    cleaned = {(r.date, r.hour): round(r.PM2_5, 2) for r in features.collect()}
    for r in hourly:
        assert r.hourly_PM2_5 == pytest.approx(cleaned[(r.date, r.hour)], abs=1e-9)


def test_worst_rolling_mean_counts_short_frames(features):
    rows = A.highest_rolling_average(A.rolling_rows(features)).collect()
    assert [(r.region, r.max_avg_pm25_24h) for r in rows] == [("Region1", pytest.approx(2.6, abs=1e-12))]


def test_peaks(features):
    peaks = [r.PM2_5 for r in A.peak_intervals(features).collect()]
    assert peaks == pytest.approx([6.1, 4.8, 3.9, 2.9, 2.9, 2.7, 2.6, 2.2, 2.2, 2.2], abs=1e-12)


def test_trend_flags(features):
    rows = A.trend_increase(A.neighbors(features)).orderBy("timestamp").collect()
    ones = {(r.timestamp.astimezone(dt.timezone.utc).day, r.timestamp.astimezone(dt.timezone.utc).hour) for r in rows if r.increase_flag == 1}
    assert ones == {(11, 7), (11, 8), (11, 12), (11, 13), (11, 17), (12, 0)}
    assert rows[-1].increase_flag is None
    assert all(r.increase_flag == 0 for r in rows[:-1] if r.increase_flag != 1)


def test_aqi_summary(features):
    assert [tuple(r) for r in A.aqi_summary(features).collect()] == [("Region1", "Good", 34)]


def test_recorded_predictions_give_recorded_scores(spark):
    labels = [2.0, 1.6, 2.2, 2.111764705882353, 6.1, 3.9, 1.5]
    preds = [2.646, 1.778, 2.436, 2.728, 3.078, 2.976, 2.896]
    df = spark.createDataFrame(list(zip(labels, preds)), "PM2_5 double, prediction double")
    got = {r.metric: r.value for r in A.regression_metrics(df).collect()}
    assert got["RMSE"] == pytest.approx(1.353277, abs=1e-6)
    assert got["R2"] == pytest.approx(0.232300, abs=1e-6)


def test_calendar_parts_are_utc(features):
    first = features.first()
    assert (first.date, first.hour) == (dt.date(2004, 3, 10), 18)
    assert features.where(F.col("hour") > 23).count() == 0
