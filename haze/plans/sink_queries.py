"""Named queries over the ``sink_readings`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  The input
is the committed, de-duplicated wide readings of the sink (see
``haze.sources.sink``); the feature table is built by
``haze.plans.features.engineer_features``.  Reference SQL for each query lives
in ``haze.plans.sql``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.functions.calendar import add_calendar_parts, utc_date
from haze.operators import analysis as A
from haze.operators import clean as C
from haze.operators.reshape import unpivot_readings as unpivot_wide
from haze.operators.sequence import lag_feature as global_lag
from haze.plans import daily_tables
from haze.plans.features import engineer_features as build_features
from haze.plans.features import clean_features, lag_and_rate
from haze.plans.tables import output_path, sink_wide, table
from haze.plans.views import sql_over_views
from haze.session import materialize
from haze.sources.files import export_predictions_parquet, write_csv
from haze.sources.sink import compact_sink, read_compacted_sink
from haze.sources.sink import uncommitted_sink_files as loose_files


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of the committed sink readings."""
    return build_features(sink_wide(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The committed sink readings cleaned as for the feature table, without the lag."""
    return clean_features(sink_wide(spark, data_dir))


def classify_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """AQI category of every raw wide reading, before imputation."""
    return A.with_aqi(sink_wide(spark, data_dir)).select("timestamp", "region", "PM2_5", "AQI_Category")


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and sample sd of each measure over the raw wide readings."""
    return C.column_stats(sink_wide(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with NULL measures set to the column mean."""
    return C.impute_mean(sink_wide(spark, data_dir))


def replace_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed readings with 3-sigma outliers replaced by the mean."""
    return C.replace_outliers(sink_wide(spark, data_dir))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed readings clamped to the 3-sigma bounds."""
    return C.cap_outliers(sink_wide(spark, data_dir))


def zscore_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with z-scores from statistics recomputed after cleaning."""
    return C.zscore(C.replace_outliers(sink_wide(spark, data_dir)))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading that outlier replacement changes, with bounds and replacement."""
    return C.outlier_report(sink_wide(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings with their UTC date and hour."""
    return add_calendar_parts(sink_wide(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 12-column feature table."""
    return features(spark, data_dir)


def capped_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built with clamping instead of mean replacement."""
    return build_features(sink_wide(spark, data_dir), outliers="cap")


def daily_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of the cleaned measures over all regions."""
    return A.daily_averages(cleaned(spark, data_dir))


def hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of the cleaned measures over all regions."""
    return A.hourly_averages(cleaned(spark, data_dir))


def daily_region_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of the cleaned measures per region."""
    return A.daily_averages(cleaned(spark, data_dir), by=("region",))


def hourly_region_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of the cleaned measures per region."""
    return A.hourly_averages(cleaned(spark, data_dir), by=("region",))


def aqi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per region and AQI category."""
    return A.aqi_summary(cleaned(spark, data_dir))


def aqi_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of feature rows per AQI category."""
    return A.aqi_proportions(cleaned(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the three measures over the feature table."""
    return A.correlation_matrix(cleaned(spark, data_dir))


def correlation_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the three measures within each region."""
    return A.correlation_matrix(cleaned(spark, data_dir), by=("region",))


def peak_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest PM2.5 readings."""
    return A.peak_intervals(cleaned(spark, data_dir))


def peak_intervals_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest PM2.5 readings within each region."""
    return A.peak_intervals_by_region(cleaned(spark, data_dir))


def spike_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with PM2.5 above 100."""
    return A.spike_events(cleaned(spark, data_dir))


def daily_spike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spikes per region and day with the day's highest reading."""
    return A.daily_spike_counts(cleaned(spark, data_dir))


def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with AQI categories, in time order."""
    return A.dashboard_table(features(spark, data_dir))


def stand_in_predictions(feature_rows: DataFrame) -> DataFrame:
    """Predictions for rows on even hours, taken from their lag, to exercise the report joins."""
    return feature_rows.where(F.col("hour") % 2 == 0).select("timestamp", "region", F.col("PM2_5_lag1").alias("prediction"))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table plus stand-in predictions joined by key."""
    f = features(spark, data_dir)
    return A.attach_predictions(f, stand_in_predictions(f))


def export_scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored readings written as Parquet; returns the written table."""
    scored = attach_predictions(spark, data_dir)
    path = output_path(spark, "scored-readings")
    if not export_predictions_parquet(scored, path):
        return spark.createDataFrame([], "timestamp timestamp, region string, PM2_5 double, PM2_5_pred double")
    return spark.read.parquet(path)


def actual_vs_lagged_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and lagged PM2.5 as a long series for the comparison chart."""
    return A.actual_vs_lagged_series(features(spark, data_dir))


def lag_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous cleaned PM2.5 in one global time order across regions."""
    cleaned = C.replace_outliers(sink_wide(spark, data_dir)).select("timestamp", "region", "PM2_5")
    return global_lag(cleaned, "PM2_5").select("timestamp", "region", "PM2_5", "PM2_5_lag1")


def region_lag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous cleaned PM2.5 per region and the fractional change from it."""
    cleaned = C.replace_outliers(sink_wide(spark, data_dir)).select("timestamp", "region", "PM2_5")
    return lag_and_rate(cleaned).select("timestamp", "region", "PM2_5", "PM2_5_lag1", "PM2_5_rate_change")


def rolling_mean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 of each reading and the 23 before it in its region."""
    return A.rolling_rows(cleaned(spark, data_dir))


def rolling_mean_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and UTC date, the highest 24-reading mean, for the trend view."""
    rolling = rolling_mean_rows(spark, data_dir).withColumn("date", utc_date("timestamp"))
    query = "SELECT region, date, max(avg_pm25_24h) AS max_avg_pm25_24h FROM {rolling} GROUP BY region, date"
    return sql_over_views(spark, query, rolling=rolling)


def rolling_mean_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PM2.5 over the 24 hours ending at each reading, per region."""
    return A.rolling_time(cleaned(spark, data_dir))


def worst_rolling_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's highest 24-reading rolling mean, worst first."""
    return A.highest_rolling_average(A.rolling_rows(cleaned(spark, data_dir)))


def worst_rolling_pm25_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's highest 24-hour rolling mean, worst first."""
    return A.highest_rolling_average(A.rolling_time(cleaned(spark, data_dir)))


def neighbor_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next PM2.5 of each reading within its region."""
    return A.neighbors(features(spark, data_dir))


def trend_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-trend flag of each reading within its region."""
    return A.trend_increase(A.neighbors(features(spark, data_dir)))


def unpivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed wide readings as long rows, NULL measures left out."""
    return unpivot_wide(sink_wide(spark, data_dir))


def uncommitted_sink_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sink files holding rows of unfinished attempts, for cleanup."""
    return loose_files(table(spark, data_dir, "sink_readings"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R2 of the lag as a stand-in prediction of PM2.5; also written as CSV."""
    f = features(spark, data_dir)
    metrics = A.regression_metrics(f, prediction="PM2_5_lag1")
    path = output_path(spark, "regression-metrics")
    write_csv(metrics, path, mode="errorifexists")
    return metrics


def regression_metrics_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region RMSE, R2 and pair count of the lag as a stand-in prediction."""
    return A.regression_metrics(features(spark, data_dir), prediction="PM2_5_lag1", by=("region",))



def sink_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: committed readings, missing values per measure, first and last reading time."""
    return A.reading_quality(sink_wide(spark, data_dir))


def rising_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals of at least three readings in which a region's PM2.5 rises from each to the next."""
    return A.rising_intervals(A.neighbors(cleaned(spark, data_dir)))


def compact_sink_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink's committed rows, rewritten as few Parquet files by date and read back."""
    path = output_path(spark, "compacted-sink")
    compact_sink(table(spark, data_dir, "sink_readings"), path)
    return read_compacted_sink(spark, path)


def append_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table grown by date: all dates but the newest in one run, the newest in the next."""
    wide, path = materialize(sink_wide(spark, data_dir), "wide"), output_path(spark, "daily-features")
    newest = wide.agg(F.max(utc_date("timestamp"))).first()[0]
    daily_tables.append_daily_features(wide.where(utc_date("timestamp") < F.lit(newest)), path)
    daily_tables.append_daily_features(wide, path)
    return daily_tables.read_daily_features(spark, path)


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """An even hourly series of each region and measure, with gaps of up to a day filled."""
    return A.fill_hourly_gaps(sink_wide(spark, data_dir))
