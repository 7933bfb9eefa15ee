"""Reference SQL (DuckDB dialect) stating what the sink-based queries return.

Each constant is a self-contained query over views named like the input
tables (``sink_readings`` ...).  Tests run them in DuckDB and compare with the
Spark results.  The fragments below are shared building blocks of those
constants.
"""

#: Committed sink rows, NaN as NULL, one row per key with each measure's maximum.
SINK_WIDE_SQL = """
SELECT timestamp, region,
       max(CASE WHEN isnan(PM2_5) THEN NULL ELSE PM2_5 END) AS PM2_5,
       max(CASE WHEN isnan(temperature) THEN NULL ELSE temperature END) AS temperature,
       max(CASE WHEN isnan(humidity) THEN NULL ELSE humidity END) AS humidity
FROM sink_readings WHERE committed
GROUP BY timestamp, region
"""


def _bounded_sql(mode: str) -> str:
    def one(c: str, m: str, s: str) -> str:
        if mode == "replace":
            return (
                f"CASE WHEN {s} IS NOT NULL AND ({c} < {m} - 3 * {s} OR {c} > {m} + 3 * {s}) "
                f"THEN {m} ELSE {c} END AS {c}"
            )
        return (
            f"CASE WHEN {s} IS NOT NULL AND {c} < {m} - 3 * {s} THEN {m} - 3 * {s} "
            f"WHEN {s} IS NOT NULL AND {c} > {m} + 3 * {s} THEN {m} + 3 * {s} ELSE {c} END AS {c}"
        )

    return ", ".join(
        [one("PM2_5", "m_p", "s_p"), one("temperature", "m_t", "s_t"), one("humidity", "m_h", "s_h")]
    )


def feature_ctes(wide_sql: str, mode: str = "replace") -> str:
    """CTEs ``wide, imputed, bounded, features`` over the wide readings ``wide_sql``."""
    return f"""
WITH wide AS ({wide_sql}),
s1 AS (SELECT avg(PM2_5) AS m_p, avg(temperature) AS m_t, avg(humidity) AS m_h FROM wide),
imputed AS (
  SELECT timestamp, region, coalesce(PM2_5, m_p) AS PM2_5, coalesce(temperature, m_t) AS temperature,
         coalesce(humidity, m_h) AS humidity, m_p, m_t, m_h
  FROM wide, s1),
s2 AS (SELECT stddev_samp(PM2_5) AS s_p, stddev_samp(temperature) AS s_t, stddev_samp(humidity) AS s_h FROM imputed),
bounded AS (SELECT timestamp, region, {_bounded_sql(mode)} FROM imputed, s2),
s3 AS (
  SELECT avg(PM2_5) AS a_p, stddev_samp(PM2_5) AS d_p, avg(temperature) AS a_t, stddev_samp(temperature) AS d_t,
         avg(humidity) AS a_h, stddev_samp(humidity) AS d_h
  FROM bounded),
lagged AS (
  SELECT b.*,
         (PM2_5 - a_p) / nullif(d_p, 0) AS PM2_5_zscore,
         (temperature - a_t) / nullif(d_t, 0) AS temperature_zscore,
         (humidity - a_h) / nullif(d_h, 0) AS humidity_zscore,
         CAST(timezone('UTC', timestamp) AS DATE) AS date,
         CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour,
         lag(PM2_5) OVER (PARTITION BY region ORDER BY timestamp) AS lag1
  FROM bounded b, s3),
features AS (
  SELECT timestamp, region, PM2_5, temperature, humidity, PM2_5_zscore, temperature_zscore, humidity_zscore,
         date, hour, coalesce(lag1, 0.0) AS PM2_5_lag1,
         coalesce(CASE WHEN lag1 IS NULL OR lag1 = 0 THEN NULL ELSE (PM2_5 - lag1) / lag1 END, 0.0)
           AS PM2_5_rate_change
  FROM lagged)
"""


AQI_CASE = """CASE WHEN PM2_5 IS NULL OR isnan(PM2_5) THEN 'Unknown' WHEN PM2_5 <= 50 THEN 'Good'
  WHEN PM2_5 <= 100 THEN 'Moderate' ELSE 'Unhealthy' END"""

SINK_FEATURES = feature_ctes(SINK_WIDE_SQL)

#: The 12-column feature table of the committed sink readings.
ENGINEER_FEATURES_SQL = SINK_FEATURES + "SELECT * FROM features"

#: The feature table built with clamping instead of mean replacement.
CAPPED_FEATURE_TABLE_SQL = feature_ctes(SINK_WIDE_SQL, "cap") + "SELECT * FROM features"

#: Committed, de-duplicated sink readings.
READ_SINK_READINGS_SQL = SINK_WIDE_SQL

#: AQI category of each raw wide reading.
CLASSIFY_AQI_SQL = f"SELECT timestamp, region, PM2_5, {AQI_CASE} AS AQI_Category FROM ({SINK_WIDE_SQL})"

#: Count, mean and sample sd per measure.
COLUMN_STATS_SQL = f"""
WITH w AS ({SINK_WIDE_SQL})
SELECT 'PM2_5' AS measure, count(PM2_5) AS n, avg(PM2_5) AS mean, stddev_samp(PM2_5) AS stddev FROM w
UNION ALL SELECT 'temperature', count(temperature), avg(temperature), stddev_samp(temperature) FROM w
UNION ALL SELECT 'humidity', count(humidity), avg(humidity), stddev_samp(humidity) FROM w
"""

#: Mean-imputed readings.
IMPUTE_MEAN_SQL = SINK_FEATURES + "SELECT timestamp, region, PM2_5, temperature, humidity FROM imputed"

#: Readings after imputation and mean replacement of outliers.
REPLACE_OUTLIERS_SQL = SINK_FEATURES + "SELECT * FROM bounded"

#: Readings after imputation and clamping of outliers.
CAP_OUTLIERS_SQL = feature_ctes(SINK_WIDE_SQL, "cap") + "SELECT * FROM bounded"

#: Cleaned readings with their z-scores.
ZSCORE_READINGS_SQL = (
    SINK_FEATURES
    + "SELECT timestamp, region, PM2_5, temperature, humidity, PM2_5_zscore, temperature_zscore, humidity_zscore FROM lagged"
)

#: Every imputed reading outside the 3-sigma bounds, with its replacement.
OUTLIER_REPORT_SQL = (
    SINK_FEATURES
    + """, long AS (
  SELECT timestamp, region, 'PM2_5' AS measure, PM2_5 AS value, m_p - 3 * s_p AS lower, m_p + 3 * s_p AS upper,
         m_p AS replacement FROM imputed, s2
  UNION ALL SELECT timestamp, region, 'temperature', temperature, m_t - 3 * s_t, m_t + 3 * s_t, m_t FROM imputed, s2
  UNION ALL SELECT timestamp, region, 'humidity', humidity, m_h - 3 * s_h, m_h + 3 * s_h, m_h FROM imputed, s2)
SELECT * FROM long WHERE value < lower OR value > upper"""
)

#: Raw readings with their UTC date and hour.
CALENDAR_PARTS_SQL = f"""SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS date,
  CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour FROM ({SINK_WIDE_SQL})"""


def _means(group: str, prefix: str) -> str:
    return (
        SINK_FEATURES
        + f"""SELECT {group}, round(avg(PM2_5), 2) AS {prefix}PM2_5, round(avg(temperature), 2) AS {prefix}temperature,
  round(avg(humidity), 2) AS {prefix}humidity FROM features GROUP BY {group}"""
    )


#: Daily means over all regions.
DAILY_AVERAGES_SQL = _means("date", "avg_")
#: Hourly means over all regions.
HOURLY_AVERAGES_SQL = _means("date, hour", "hourly_")
#: Daily means per region.
DAILY_REGION_AVERAGES_SQL = _means("region, date", "avg_")
#: Hourly means per region.
HOURLY_REGION_AVERAGES_SQL = _means("region, date, hour", "hourly_")

#: Feature rows per region and AQI category.
AQI_SUMMARY_SQL = (
    SINK_FEATURES
    + f"""SELECT region, {AQI_CASE} AS AQI_Category, count(*) AS count FROM features
GROUP BY 1, 2 ORDER BY 1, 2"""
)

#: Count and share of feature rows per AQI category.
AQI_PROPORTIONS_SQL = (
    SINK_FEATURES
    + f"""SELECT {AQI_CASE} AS AQI_Category, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM features GROUP BY 1"""
)


def _corr(group: str) -> str:
    sel = f"{group}, " if group else ""
    grp = f"GROUP BY {group}" if group else ""
    parts = []
    cols = ["PM2_5", "temperature", "humidity"]
    for x in cols:
        for y in cols:
            if x == y:
                value = f"CASE WHEN count({x}) >= 2 AND var_pop({x}) > 0 THEN 1.0 END"
            else:
                value = (
                    f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
                    f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
                )
            parts.append(f"SELECT {sel}'{x}' AS col_x, '{y}' AS col_y, {value} AS corr FROM features {grp}")
    return SINK_FEATURES + "\nUNION ALL\n".join(parts)


#: Pearson matrix over the feature table.
CORRELATION_MATRIX_SQL = _corr("")
#: Pearson matrix within each region.
CORRELATION_BY_REGION_SQL = _corr("region")

#: The ten highest PM2.5 readings.
PEAK_INTERVALS_SQL = (
    SINK_FEATURES + "SELECT timestamp, region, PM2_5 FROM features ORDER BY PM2_5 DESC, timestamp, region LIMIT 10"
)

#: The ten highest PM2.5 readings per region, ranked.
PEAK_INTERVALS_BY_REGION_SQL = (
    SINK_FEATURES
    + """SELECT timestamp, region, PM2_5, rank FROM (
  SELECT timestamp, region, PM2_5,
         CAST(row_number() OVER (PARTITION BY region ORDER BY PM2_5 DESC, timestamp) AS INTEGER) AS rank
  FROM features) WHERE rank <= 10"""
)

#: Feature rows above 100.
SPIKE_EVENTS_SQL = (
    SINK_FEATURES
    + f"SELECT timestamp, region, PM2_5, {AQI_CASE} AS AQI_Category FROM features WHERE PM2_5 > 100 ORDER BY timestamp, region"
)

#: Spikes per region and day.
DAILY_SPIKE_COUNTS_SQL = (
    SINK_FEATURES
    + "SELECT region, date, count(*) AS spikes, max(PM2_5) AS max_PM2_5 FROM features WHERE PM2_5 > 100 GROUP BY 1, 2"
)

#: The feature table plus AQI category.
DASHBOARD_TABLE_SQL = SINK_FEATURES + f"SELECT *, {AQI_CASE} AS AQI_Category FROM features ORDER BY timestamp, region"

#: Actual and lagged series in long form.
ACTUAL_VS_LAGGED_SERIES_SQL = (
    SINK_FEATURES
    + """SELECT timestamp, region, 'PM2_5' AS series, PM2_5 AS value FROM features
UNION ALL SELECT timestamp, region, 'PM2_5_lag1', PM2_5_lag1 FROM features
ORDER BY timestamp, region, series"""
)

#: Feature table plus the stand-in prediction (lag on even hours).
ATTACH_PREDICTIONS_SQL = (
    SINK_FEATURES + "SELECT *, CASE WHEN hour % 2 = 0 THEN PM2_5_lag1 END AS PM2_5_pred FROM features"
)

#: Scored readings exported for the report.
EXPORT_SCORED_READINGS_SQL = (
    SINK_FEATURES
    + "SELECT timestamp, region, PM2_5, CASE WHEN hour % 2 = 0 THEN PM2_5_lag1 END AS PM2_5_pred FROM features"
)

#: Global-order lag of the cleaned readings.
LAG_FEATURE_SQL = (
    SINK_FEATURES
    + "SELECT timestamp, region, PM2_5, lag(PM2_5) OVER (ORDER BY timestamp, region COLLATE \"C\") AS PM2_5_lag1 FROM bounded"
)

#: Per-region lag and rate of the cleaned readings, NULLs set to 0.
REGION_LAG_RATE_SQL = (
    SINK_FEATURES
    + """SELECT timestamp, region, PM2_5, coalesce(l, 0.0) AS PM2_5_lag1,
  coalesce(CASE WHEN l IS NULL OR l = 0 THEN NULL ELSE (PM2_5 - l) / l END, 0.0) AS PM2_5_rate_change
FROM (SELECT *, lag(PM2_5) OVER (PARTITION BY region ORDER BY timestamp) AS l FROM bounded)"""
)

_ROWS = """SELECT timestamp, region, PM2_5,
  avg(PM2_5) OVER (PARTITION BY region ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS avg_pm25_24h
FROM features"""
_TIME = """SELECT timestamp, region, PM2_5,
  avg(PM2_5) OVER (PARTITION BY region ORDER BY epoch_us(timestamp)
                   RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS avg_pm25_24h
FROM features"""

#: 24-row rolling mean per region.
ROLLING_MEAN_ROWS_SQL = SINK_FEATURES + _ROWS
#: Highest 24-row rolling mean per region and date.
ROLLING_MEAN_ROWS_BY_DAY_SQL = (
    SINK_FEATURES
    + f"SELECT region, CAST(timestamp AS DATE) AS date, max(avg_pm25_24h) AS max_avg_pm25_24h FROM ({_ROWS}) GROUP BY ALL"
)
#: 24-hour rolling mean per region.
ROLLING_MEAN_TIME_SQL = SINK_FEATURES + _TIME
#: Worst 24-row rolling mean per region.
WORST_ROLLING_PM25_SQL = (
    SINK_FEATURES
    + f"SELECT region, max(avg_pm25_24h) AS max_avg_pm25_24h FROM ({_ROWS}) GROUP BY region ORDER BY 2 DESC"
)
#: Worst 24-hour rolling mean per region.
WORST_ROLLING_PM25_TIME_SQL = (
    SINK_FEATURES
    + f"SELECT region, max(avg_pm25_24h) AS max_avg_pm25_24h FROM ({_TIME}) GROUP BY region ORDER BY 2 DESC"
)

_NEIGHBORS = """SELECT timestamp, region,
  lag(PM2_5) OVER (PARTITION BY region ORDER BY timestamp) AS PM2_5_prev, PM2_5,
  lead(PM2_5) OVER (PARTITION BY region ORDER BY timestamp) AS PM2_5_next
FROM features"""

#: Previous and next PM2.5 per region.
NEIGHBOR_VALUES_SQL = SINK_FEATURES + _NEIGHBORS
#: Rising-trend flag per region.
TREND_INCREASE_SQL = (
    SINK_FEATURES
    + f"SELECT *, CAST(PM2_5_prev < PM2_5 AND PM2_5 < PM2_5_next AS INTEGER) AS increase_flag FROM ({_NEIGHBORS})"
)

#: Wide readings in long form, NULL measures left out.
UNPIVOT_READINGS_SQL = f"""
WITH w AS ({SINK_WIDE_SQL})
SELECT timestamp, region, 'PM2.5' AS metric, PM2_5 AS value FROM w WHERE PM2_5 IS NOT NULL
UNION ALL SELECT timestamp, region, 'temperature', temperature FROM w WHERE temperature IS NOT NULL
UNION ALL SELECT timestamp, region, 'humidity', humidity FROM w WHERE humidity IS NOT NULL
"""

#: Sink files with rows of unfinished attempts.
UNCOMMITTED_SINK_FILES_SQL = """
WITH loose AS (SELECT * FROM sink_readings WHERE NOT committed),
ck AS (SELECT DISTINCT timestamp, region FROM sink_readings WHERE committed),
fresh AS (
  SELECT sink_file, count(*) AS new_keys FROM (
    SELECT DISTINCT l.sink_file, l.timestamp, l.region FROM loose l
    WHERE NOT EXISTS (SELECT 1 FROM ck WHERE ck.timestamp = l.timestamp AND ck.region = l.region))
  GROUP BY sink_file)
SELECT l.sink_file, count(*) AS rows, coalesce(max(f.new_keys), 0) AS new_keys
FROM loose l LEFT JOIN fresh f USING (sink_file) GROUP BY l.sink_file
"""

_PAIRS = "SELECT region, PM2_5 AS y, PM2_5_lag1 AS p FROM features"

#: RMSE and R2 of the lag as a stand-in prediction.
REGRESSION_METRICS_SQL = (
    SINK_FEATURES
    + f""", m AS (SELECT avg((y - p) * (y - p)) AS mse, var_pop(y) AS v FROM ({_PAIRS}))
SELECT 'RMSE' AS metric, sqrt(mse) AS value FROM m
UNION ALL SELECT 'R2', 1 - mse / nullif(v, 0) FROM m"""
)

#: Per-region RMSE and R2 of the lag as a stand-in prediction.
REGRESSION_METRICS_BY_REGION_SQL = (
    SINK_FEATURES
    + f"""SELECT region, count(*) AS n, sqrt(avg((y - p) * (y - p))) AS rmse,
  1 - avg((y - p) * (y - p)) / nullif(var_pop(y), 0) AS r2 FROM ({_PAIRS}) GROUP BY region"""
)

#: Per-region reading counts, missing values and time span of the committed sink readings.
SINK_QUALITY_REPORT_SQL = f"""
SELECT region, count(*) AS readings, count(*) FILTER (WHERE PM2_5 IS NULL) AS missing_PM2_5,
  count(*) FILTER (WHERE temperature IS NULL) AS missing_temperature,
  count(*) FILTER (WHERE humidity IS NULL) AS missing_humidity,
  min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ({SINK_WIDE_SQL}) GROUP BY region
"""

#: Runs of at least three readings in a region, each above the one before.
RISING_INTERVALS_SQL = (
    SINK_FEATURES
    + """SELECT region, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
  min(PM2_5) AS start_PM2_5, max(PM2_5) AS end_PM2_5
FROM (SELECT *, sum(starts) OVER (PARTITION BY region ORDER BY timestamp) AS run
      FROM (SELECT region, timestamp, PM2_5,
              CASE WHEN PM2_5 > lag(PM2_5) OVER (PARTITION BY region ORDER BY timestamp) THEN 0 ELSE 1 END AS starts
            FROM features))
GROUP BY region, run HAVING count(*) >= 3"""
)

#: Committed sink rows as they are, with their UTC date.
COMPACT_SINK_READINGS_SQL = """
SELECT timestamp, region, PM2_5, temperature, humidity, CAST(timezone('UTC', timestamp) AS DATE) AS date
FROM sink_readings WHERE committed
"""


_SO_FAR = "OVER (ORDER BY date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_GROWN_MEASURES = ("PM2_5", "temperature", "humidity")


def _each(text: str) -> str:
    """``text`` once for every measure ``x``."""
    return ", ".join(text.format(x=x, so_far=_SO_FAR) for x in _GROWN_MEASURES)


#: The feature table with each date cleaned by the statistics of the dates up to it.
APPEND_DAILY_FEATURES_SQL = f"""
WITH wide AS (SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS date FROM ({SINK_WIDE_SQL})),
known AS (SELECT *, {_each("avg({x}) {so_far} AS m_{x}, sqrt(var_pop({x}) {so_far} * count({x}) {so_far} / nullif(count(*) {so_far} - 1, 0)) AS s_{x}")} FROM wide),
cleaned AS (SELECT timestamp, region, date,
  {_each("CASE WHEN {x} IS NULL OR abs({x} - m_{x}) > 3 * s_{x} THEN m_{x} ELSE {x} END AS {x}")} FROM known),
scaled AS (SELECT *, {_each("({x} - avg({x}) {so_far}) / nullif(stddev_samp({x}) {so_far}, 0) AS z_{x}")},
  lag(PM2_5) OVER (PARTITION BY region ORDER BY timestamp) AS before FROM cleaned)
SELECT timestamp, region, PM2_5, temperature, humidity,
  {_each("CASE WHEN abs(z_{x}) < 1e-9 THEN 0 ELSE z_{x} END AS {x}_zscore")}, date,
  CAST(hour(timezone('UTC', timestamp)) AS INTEGER) AS hour,
  coalesce(before, 0) AS PM2_5_lag1, coalesce((PM2_5 - before) / nullif(before, 0), 0) AS PM2_5_rate_change
FROM scaled
"""

#: Hourly means of each region and metric, with short gaps filled on a straight line.
FILL_HOURLY_GAPS_SQL = f"""
WITH hourly AS (SELECT region, metric, date_trunc('hour', timestamp) AS hour_start, avg(value) AS value, count(*) AS readings
  FROM ({UNPIVOT_READINGS_SQL}) WHERE value <> -200 GROUP BY 1, 2, 3),
paired AS (SELECT *, lead(value) OVER w AS next_value, date_diff('hour', hour_start, lead(hour_start) OVER w) AS hours
  FROM hourly WINDOW w AS (PARTITION BY region, metric ORDER BY hour_start)),
steps AS (SELECT *, unnest(range(CASE WHEN hours <= 25 THEN hours ELSE 1 END)) AS step FROM paired)
SELECT region, metric, hour_start + to_hours(CAST(step AS INTEGER)) AS hour_start,
  CASE WHEN step = 0 THEN value ELSE value + (next_value - value) * step / hours END AS value,
  CASE WHEN step = 0 THEN readings ELSE 0 END AS readings
FROM steps
"""
