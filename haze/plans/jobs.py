"""End-to-end jobs that write their outputs, each returning its main table.

Each job writes several outputs from one computed table, so that table is
first materialized under the shared checkpoint folder; every output then reads
it instead of recomputing the whole chain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haze.functions.calendar import utc_date
from haze.operators import analysis as A
from haze.operators import model as M
from haze.plans.features import engineer_features
from haze.session import materialize
from haze.sources.files import export_ordered_csv, export_predictions_parquet, path_exists, write_csv
from haze.sources.sink import read_sink_folder

FORECASTS = "timestamp timestamp, region string, PM2_5 double, PM2_5_lag1 double, PM2_5_pred double, month date"


def build_feature_tables(spark: SparkSession, sink_path: str, out_dir: str) -> DataFrame:
    """Sink folder to the feature table, written with its daily and hourly means.

    Outputs (headered CSV, replacing earlier output): ``features``,
    ``daily_averages`` and ``hourly_averages`` under ``out_dir``.
    """
    features = materialize(engineer_features(read_sink_folder(spark, sink_path)), "features")
    write_csv(features, f"{out_dir}/features")
    write_csv(A.daily_averages(features), f"{out_dir}/daily_averages")
    write_csv(A.hourly_averages(features), f"{out_dir}/hourly_averages")
    return features


def analyze_pollution(features: DataFrame, out_dir: str, stored: bool = False) -> DataFrame:
    """Worst rolling means, peaks, rising trends and AQI counts, each written as headered CSV.

    Returns the worst 24-reading mean per region, worst first.  ``stored`` says
    that ``features`` is read from a stored table, which needs no other copy.
    """
    features = features if stored else materialize(features, "analysis-input")
    rolling = A.rolling_rows(features)
    worst = A.highest_rolling_average(rolling)
    write_csv(worst, f"{out_dir}/highest_avg_pm25_24h")
    write_csv(A.peak_intervals(features), f"{out_dir}/peak_pollution_intervals")
    write_csv(A.trend_increase(A.neighbors(features)), f"{out_dir}/pm25_trend_increase")
    write_csv(A.aqi_summary(features), f"{out_dir}/aqi_classification_summary")
    return worst


def build_dashboard_report(features: DataFrame, out_dir: str, stored: bool = False) -> DataFrame:
    """The dashboard table and the data behind its four charts, exported as ordered CSV.

    When the input carries ``PM2_5_pred``, the scored readings are also
    exported as Parquet.  Nothing is collected to the driver.  ``stored`` is that
    of ``analyze_pollution``.
    """
    features = features if stored else materialize(features, "report-input")
    dashboard = A.dashboard_table(features)
    export_ordered_csv(dashboard, f"{out_dir}/dashboard_data", ["timestamp", "region"])
    export_ordered_csv(A.actual_vs_lagged_series(features), f"{out_dir}/actual_vs_lagged", ["timestamp", "region", "series"])
    export_ordered_csv(A.spike_events(features), f"{out_dir}/spike_events", ["timestamp", "region"])
    export_ordered_csv(A.aqi_proportions(features), f"{out_dir}/aqi_proportions", ["AQI_Category"])
    export_ordered_csv(A.correlation_matrix(features), f"{out_dir}/correlation_matrix", ["col_x", "col_y"])
    export_predictions_parquet(features, f"{out_dir}/ml_predictions")
    return dashboard


def forecast_pm25(features: DataFrame, out_dir: str, trees=M.TREE_GRID, depths=M.DEPTH_GRID) -> DataFrame:
    """Tunes a forest on a random 80/20 split, scores the test rows and reports RMSE and R2.

    Writes the refit model (``model``, refusing an existing path) and checks
    that the model read back predicts the same, then the test predictions
    (``predictions``, CSV, refusing an existing path) and the two metric rows
    (``metrics``, CSV).
    """
    rows = materialize(M.assemble_features(features), "model-input")
    train, test = M.random_split(rows)
    model, _ = M.tune_forest(train, trees, depths)
    M.save_model(model, f"{out_dir}/model")
    scored = materialize(M.predict(model, test), "predictions")
    reloaded = M.predict(M.load_model(f"{out_dir}/model"), test).select(
        "timestamp", "region", F.col("prediction").alias("__reloaded")
    )
    differing = scored.join(reloaded, ["timestamp", "region"], "full").where(
        ~F.col("prediction").eqNullSafe(F.col("__reloaded"))
    )
    if differing.limit(1).count():
        raise RuntimeError("the reloaded model does not reproduce the saved model's predictions")
    write_csv(scored, f"{out_dir}/predictions", mode="errorifexists")
    metrics = A.regression_metrics(scored)
    write_csv(metrics, f"{out_dir}/metrics")
    return metrics


def build_scored_report(features: DataFrame, out_dir: str) -> DataFrame:
    """The dashboard report with predictions for readings that the forest was not trained on.

    A hash of the key decides which fifth of the readings is scored; the others
    have a NULL ``PM2_5_pred``.  Writes what ``build_dashboard_report`` does.
    """
    features = materialize(features, "scored-input")
    rows = M.hash_split(M.assemble_features(features))
    part = lambda name: materialize(rows.where(F.col("split") == name).drop("split"), name)
    scored = M.predict(M.fit_forest(part("train")), part("test"))
    return build_dashboard_report(A.attach_predictions(A.with_aqi(features), scored), out_dir)


def forecast_new_readings(history: DataFrame, new: DataFrame, out_dir: str) -> DataFrame:
    """Forecasts each reading of ``new`` from the one before, with a forest that only learned from ``history``.

    Both are feature tables.  The forest is saved (``model``, refusing an existing
    path), and the forecasts are made with the model read back from there.
    """
    train = materialize(M.forecast_examples(history), "history-examples")
    M.save_model(M.fit_forest(train), f"{out_dir}/model")
    return M.forecast(M.load_model(f"{out_dir}/model"), M.forecast_examples(new))


def backtest_forecasts(features: DataFrame, out_dir: str) -> DataFrame:
    """Errors of forecasting each month with a forest that knows only the months before it.

    One row for each region and month, beside the error of repeating the last
    reading.  ``features`` must know no later date either.  Every forecast is written
    (``forecasts``, Parquet by month).  The first month only serves for training.
    """
    month = F.trunc(utc_date("timestamp"), "month")
    examples = materialize(M.forecast_examples(features).withColumn("month", month), "examples")
    for m in sorted(r["month"] for r in examples.select("month").distinct().collect())[1:]:
        model = M.fit_forest(examples.where(F.col("month") < F.lit(m)))
        made = M.forecast(model, examples.where(F.col("month") == F.lit(m)))
        made.withColumn("month", F.lit(m)).write.mode("append").partitionBy("month").parquet(f"{out_dir}/forecasts")
    spark, path = features.sparkSession, f"{out_dir}/forecasts"
    written = spark.read.schema(FORECASTS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], FORECASTS)
    error = lambda guess: F.sqrt(F.avg((F.col(guess) - F.col("PM2_5")) ** 2))
    return written.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("readings"), error("PM2_5_pred").alias("RMSE"), error("PM2_5_lag1").alias("naive_RMSE")
    )
