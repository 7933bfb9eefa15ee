"""Hand-made edge cases for parsing, reshaping, cleaning, classification and windows."""

import datetime as dt

import pytest
from haze.operators import analysis as A
from haze.operators import clean as C
from haze.plans.features import engineer_features, lag_and_rate
from haze.sources.lines import line_rejects, parse_lines

UTC = dt.timezone.utc
WIDE = "timestamp timestamp, region string, PM2_5 double, temperature double, humidity double"


def ts(h, d=1):
    return dt.datetime(2025, 1, d, h, tzinfo=UTC)


def test_parse_lines_never_fails(spark):
    # Made-up lines, deliberately malformed, for the test.
    lines = [
        "2025-01-01 10:00:00,Region1,PM2.5,12.5",
        "2025-01-01 10:00:00,Region1,PM2.5",
        "2025-01-01 10:00:00,Region1,humidity,60.1,extra note, with commas",
        "2025-01-01 10:00:00,Region1,PM2.5,n/a",
        "2025-01-01 10:00:00,Region1,PM2.5,NaN",
        "2025-01-01 10:00:00,Region1,PM2.5,12,3",
        "2025-02-30 10:00:00,Region1,PM2.5,1.0",
        "03/01/2025 10:00,Region1,PM2.5,1.0",
        "2025-01-01 10:00:00,Region1,PM2.5,-200",
        "",
    ]
    df = spark.createDataFrame([(i, "f", dt.datetime(2025, 1, 1, tzinfo=UTC), s) for i, s in enumerate(lines)],
                               "line_id long, file_name string, arrived_at timestamp, line string")
    got = {r.line_id: r for r in parse_lines(df).collect()}
    assert len(got) == len(lines)
    assert got[0].value == 12.5 and got[0].metric == "PM2.5" and got[0].timestamp is not None
    assert got[1].value is None
    assert got[2].value == 60.1
    assert got[3].value is None and got[4].value is None
    assert got[5].value == 12.0
    assert got[6].timestamp is None and got[7].timestamp is None
    assert got[8].value == -200.0
    assert got[9].region is None and got[9].timestamp is None
    reasons = {r.line_id: r.reason for r in line_rejects(df).collect()}
    assert reasons == {1: "bad_value", 3: "bad_value", 4: "bad_value", 6: "bad_timestamp", 7: "bad_timestamp", 9: "bad_timestamp"}


def test_statistics_of_degenerate_columns(spark):
    one = spark.createDataFrame([(ts(1), "A", None, 5.0, 7.0)], WIDE)
    assert [r.mean for r in C.column_stats(one).collect()] == [None, 5.0, 7.0]
    out = engineer_features(one).collect()
    assert len(out) == 1 and out[0].PM2_5 is None and out[0].temperature == 5.0
    assert out[0].temperature_zscore is None
    const = spark.createDataFrame([(ts(h), "A", 4.0, 1.0, None) for h in range(5)], WIDE)
    z = C.zscore(C.replace_outliers(const)).collect()
    assert all(r.PM2_5_zscore is None and r.PM2_5 == 4.0 and r.humidity is None for r in z)


def test_outliers_replace_and_cap(spark):
    rows = [(ts(h), "A", 10.0, 1.0, 1.0) for h in range(20)] + [(ts(21), "A", 1000.0, 1.0, 1.0)]
    wide = spark.createDataFrame(rows, WIDE)
    rep = {r.timestamp.hour: r.PM2_5 for r in C.replace_outliers(wide).collect()}
    mean = (20 * 10.0 + 1000.0) / 21
    assert rep[21] == pytest.approx(mean)
    cap = {r.timestamp.hour: r.PM2_5 for r in C.cap_outliers(wide).collect()}
    assert 10.0 < cap[21] < 1000.0
    report = C.outlier_report(wide).collect()
    assert [(r.measure, r.value) for r in report] == [("PM2_5", 1000.0)]


def test_lag_stays_in_region_and_zero_lag_gives_zero_rate(spark):
    wide = spark.createDataFrame(
        [(ts(1), "A", 0.0, 1.0, 1.0), (ts(1), "B", 5.0, 1.0, 1.0), (ts(2), "A", 4.0, 1.0, 1.0), (ts(2), "B", 10.0, 1.0, 1.0)],
        WIDE)
    got = {(r.region, r.timestamp.hour): (r.PM2_5_lag1, r.PM2_5_rate_change) for r in lag_and_rate(wide).collect()}
    assert got[("A", 1)] == (0.0, 0.0) and got[("B", 1)] == (0.0, 0.0)
    assert got[("A", 2)] == (0.0, 0.0)
    assert got[("B", 2)] == (5.0, 1.0)


def test_row_and_time_windows_differ_across_a_gap(spark):
    rows = [(ts(0, 1), "A", 10.0, 1.0, 1.0), (ts(0, 3), "A", 20.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, WIDE)
    by_rows = {r.timestamp.day: r.avg_pm25_24h for r in A.rolling_rows(df).collect()}
    by_time = {r.timestamp.day: r.avg_pm25_24h for r in A.rolling_time(df).collect()}
    assert by_rows[3] == 15.0
    assert by_time[3] == 20.0


def test_trend_flag_at_series_start(spark):
    rising = spark.createDataFrame([(ts(h), "A", float(h), 1.0, 1.0) for h in range(1, 4)], WIDE)
    falling = spark.createDataFrame([(ts(h), "B", float(10 - h), 1.0, 1.0) for h in range(1, 4)], WIDE)
    flags = {(r.region, r.timestamp.hour): r.increase_flag for r in A.trend_increase(A.neighbors(rising.union(falling))).collect()}
    assert flags[("A", 1)] is None and flags[("A", 2)] == 1 and flags[("A", 3)] is None
    assert flags[("B", 1)] == 0 and flags[("B", 2)] == 0 and flags[("B", 3)] == 0


def test_correlation_is_null_for_constant_columns(spark):
    df = spark.createDataFrame([(ts(h), "A", float(h), 2.0 * h, 5.0) for h in range(6)], WIDE)
    got = {(r.col_x, r.col_y): r.corr for r in A.correlation_matrix(df).collect()}
    assert got[("PM2_5", "PM2_5")] == 1.0
    assert got[("PM2_5", "temperature")] == pytest.approx(1.0)
    assert got[("PM2_5", "humidity")] is None and got[("humidity", "humidity")] is None
