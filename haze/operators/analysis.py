"""Pollution analyses over the feature table: means, categories, peaks, trends, correlations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haze.functions.aqi import classify_aqi
from haze.operators.reshape import unpivot_readings
from haze.operators.sequence import DAY_SECONDS, HOUR_SECONDS, neighbor_values, rolling_mean_rows, rolling_mean_time, top_k_per_group
from haze.schemas import KEY, MEASURES, VENDOR_MISSING


def _rounded_means(df: DataFrame, group, prefix: str, cols=MEASURES, places: int = 2) -> DataFrame:
    return df.groupBy(*group).agg(*[F.round(F.avg(c), places).alias(prefix + c) for c in cols])


def daily_averages(features: DataFrame, cols=MEASURES, by=()) -> DataFrame:
    """Per UTC date (and ``by``), ``avg_<col>`` of the cleaned measures rounded to 2 places."""
    return _rounded_means(features, [*by, "date"], "avg_", cols)


def hourly_averages(features: DataFrame, cols=MEASURES, by=()) -> DataFrame:
    """Per UTC date and hour (and ``by``), ``hourly_<col>`` rounded to 2 places."""
    return _rounded_means(features, [*by, "date", "hour"], "hourly_", cols)


def with_aqi(df: DataFrame, col: str = "PM2_5", out: str = "AQI_Category") -> DataFrame:
    """Adds the AQI category of ``col``."""
    return df.withColumn(out, classify_aqi(col))


def aqi_summary(features: DataFrame, col: str = "PM2_5", by=("region",)) -> DataFrame:
    """Row count per group and AQI category, ordered by both; empty categories are absent."""
    return (
        with_aqi(features, col)
        .groupBy(*by, "AQI_Category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(*by, "AQI_Category")
    )


def aqi_proportions(features: DataFrame, col: str = "PM2_5") -> DataFrame:
    """Count and share of rows in each AQI category; the shares sum to 1."""
    counts = with_aqi(features, col).groupBy("AQI_Category").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("count") / total)


def correlation_matrix(features: DataFrame, cols=MEASURES, by=()) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over rows where both are present.

    NULL with fewer than two such rows or when either side is constant there;
    the diagonal is exactly 1.0 where defined.  One aggregate computes all
    pairs, grouped by ``by`` when given.
    """
    aggs = []
    pairs = [(x, y) for x in cols for y in cols]
    for x, y in pairs:
        tag = f"{x}__{y}"
        aggs += [
            F.regr_count(F.col(y), F.col(x)).alias("n_" + tag),
            F.regr_sxy(F.col(y), F.col(x)).alias("sxy_" + tag),
            F.regr_sxx(F.col(y), F.col(x)).alias("sxx_" + tag),
            F.regr_syy(F.col(y), F.col(x)).alias("syy_" + tag),
        ]
    s = features.groupBy(*by).agg(*aggs)
    entries = []
    for x, y in pairs:
        tag = f"{x}__{y}"
        n, sxy, sxx, syy = (F.col(p + tag) for p in ("n_", "sxy_", "sxx_", "syy_"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        value = F.lit(1.0) if x == y else sxy / F.sqrt(sxx * syy)
        entries.append(
            F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), F.when(defined, value).alias("corr"))
        )
    return s.select(*by, F.inline(F.array(*entries)))


def peak_intervals(features: DataFrame, col: str = "PM2_5", k: int = 10) -> DataFrame:
    """The ``k`` highest readings overall; ties go to the earlier timestamp, then region."""
    return (
        features.orderBy(F.col(col).desc_nulls_last(), F.col("timestamp").asc(), F.col("region").asc())
        .limit(k)
        .select("timestamp", "region", col)
    )


def peak_intervals_by_region(features: DataFrame, col: str = "PM2_5", k: int = 10) -> DataFrame:
    """The ``k`` highest readings within each region, ranked 1..k, ties by earlier timestamp."""
    top = top_k_per_group(
        features.select("timestamp", "region", col),
        k,
        by=("region",),
        order=(F.col(col).desc_nulls_last(), F.col("timestamp").asc()),
    )
    return top.select("timestamp", "region", col, F.col("rank").cast("int").alias("rank"))


def spike_events(features: DataFrame, col: str = "PM2_5", threshold: float = 100.0) -> DataFrame:
    """Readings strictly above ``threshold`` with their AQI category, in time order."""
    return (
        with_aqi(features.where(F.col(col) > F.lit(threshold)), col)
        .select("timestamp", "region", col, "AQI_Category")
        .orderBy("timestamp", "region")
    )


def daily_spike_counts(features: DataFrame, col: str = "PM2_5", threshold: float = 100.0) -> DataFrame:
    """Spikes per region and UTC date, with the day's highest spike."""
    return (
        features.where(F.col(col) > F.lit(threshold))
        .groupBy("region", "date")
        .agg(F.count(F.lit(1)).alias("spikes"), F.max(col).alias("max_" + col))
    )


def rolling_rows(features: DataFrame, col: str = "PM2_5", rows: int = 24, out: str = "avg_pm25_24h") -> DataFrame:
    """``timestamp, region, col, out``: mean of each reading and the ``rows - 1`` before it per region."""
    r = rolling_mean_rows(features.select("timestamp", "region", col), col, rows=rows, out=out)
    return r.select("timestamp", "region", col, out)


def rolling_time(features: DataFrame, col: str = "PM2_5", hours: int = 24, out: str = "avg_pm25_24h") -> DataFrame:
    """``timestamp, region, col, out``: mean over the ``hours`` ending at each reading per region."""
    r = rolling_mean_time(features.select("timestamp", "region", col), col, span_seconds=hours * 3600, out=out)
    return r.select("timestamp", "region", col, out)


def highest_rolling_average(rolling: DataFrame, col: str = "avg_pm25_24h", by=("region",), out: str = "max_avg_pm25_24h") -> DataFrame:
    """Per region, the highest rolling mean over all history, worst first."""
    return rolling.groupBy(*by).agg(F.max(col).alias(out)).orderBy(F.col(out).desc())


def neighbors(features: DataFrame, col: str = "PM2_5") -> DataFrame:
    """``timestamp, region, <col>_prev, col, <col>_next`` within each region by time."""
    n = neighbor_values(
        features.select("timestamp", "region", col), col, prev=col + "_prev", nxt=col + "_next", bucket_seconds=DAY_SECONDS
    )
    return n.select("timestamp", "region", col + "_prev", col, col + "_next")


def trend_increase(neighbor_rows: DataFrame, col: str = "PM2_5") -> DataFrame:
    """Adds ``increase_flag``: 1 when prev < x < next, 0 when a comparison fails, NULL when open."""
    prev, nxt = F.col(col + "_prev"), F.col(col + "_next")
    flag = ((prev < F.col(col)) & (F.col(col) < nxt)).cast("int")
    return neighbor_rows.withColumn("increase_flag", flag)


def dashboard_table(features: DataFrame, col: str = "PM2_5") -> DataFrame:
    """The feature table plus ``AQI_Category``, in time order."""
    return with_aqi(features, col).orderBy("timestamp", "region")


def attach_predictions(features: DataFrame, predictions: DataFrame, prediction: str = "prediction", keys=KEY) -> DataFrame:
    """Adds ``PM2_5_pred`` by a left join on the key; NULL where a row was not scored."""
    p = predictions.select(*keys, F.col(prediction).alias("PM2_5_pred"))
    return features.join(p, list(keys), "left")


#: Columns that the comparison chart shows, the last only where there are predictions.
SERIES = ("PM2_5", "PM2_5_lag1", "PM2_5_pred")


def actual_vs_lagged_series(features: DataFrame) -> DataFrame:
    """Long, time-ordered ``(timestamp, region, series, value)`` of actual, lagged and predicted PM2.5.

    Readings are dealt out by time before each becomes several rows, so the sort moves every reading once.
    """
    entries = [
        F.struct(F.lit("PM2_5").alias("series"), F.col("PM2_5").alias("value")),
        F.struct(F.lit("PM2_5_lag1").alias("series"), F.col("PM2_5_lag1").alias("value")),
    ]
    has_pred = "PM2_5_pred" in features.columns
    if has_pred:
        entries.append(F.struct(F.lit("PM2_5_pred").alias("series"), F.col("PM2_5_pred").alias("value")))
    dealt = features.select("timestamp", "region", *[c for c in SERIES if c in features.columns]).repartitionByRange("timestamp", "region")
    long = dealt.select("timestamp", "region", F.inline(F.array(*entries)))
    if has_pred:
        long = long.where((F.col("series") != F.lit("PM2_5_pred")) | F.col("value").isNotNull())
    return long.orderBy("timestamp", "region", "series")


def regression_metrics(scored: DataFrame, label: str = "PM2_5", prediction: str = "prediction", by=()) -> DataFrame:
    """RMSE and R2 of ``prediction`` against ``label`` over pairs where both are present.

    R2 = 1 - mean squared error / population variance of the label, NULL when
    that variance is 0 or there are no pairs.  Without ``by`` the result is the
    two rows ``(metric, value)``; with ``by`` one row per group with ``n``,
    ``rmse`` and ``r2``.
    """
    pairs = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    e2 = (F.col(label) - F.col(prediction)) * (F.col(label) - F.col(prediction))
    s = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e2).alias("__mse"), F.var_pop(label).alias("__var")
    )
    rmse = F.sqrt("__mse")
    r2 = F.lit(1.0) - F.try_divide(F.col("__mse"), F.nullif(F.col("__var"), F.lit(0.0)))
    if by:
        return s.select(*by, F.col("n").cast("long").alias("n"), rmse.alias("rmse"), r2.alias("r2"))
    rows = F.array(
        F.struct(F.lit("RMSE").alias("metric"), rmse.alias("value")),
        F.struct(F.lit("R2").alias("metric"), r2.alias("value")),
    )
    return s.select(F.inline(rows))


def reading_quality(wide: DataFrame, cols=MEASURES, by=("region",)) -> DataFrame:
    """Per region: readings, missing values per measure, and the first and last reading time.

    Columns ``region, readings, missing_<col>..., first_timestamp,
    last_timestamp``; one aggregate with map-side combining.
    """
    aggs = [F.count(F.lit(1)).alias("readings")]
    aggs += [F.count_if(F.col(c).isNull()).alias("missing_" + c) for c in cols]
    aggs += [F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")]
    return wide.groupBy(*by).agg(*aggs)


def rising_intervals(neighbor_rows: DataFrame, col: str = "PM2_5", least: int = 3) -> DataFrame:
    """Longest runs of at least ``least`` successive readings in a region, each above the one before.

    Runs are first found within a day.  Those that go on over midnight, at most
    two for each region and day, are then joined, so no task orders all
    readings of a region.  Takes the rows of ``neighbors``.
    """
    value, order = F.col(col), "timestamp"
    rows = neighbor_rows.select(
        "region",
        order,
        value.alias("value"),
        F.coalesce(F.col(col + "_prev") < value, F.lit(False)).alias("rises"),
        F.coalesce(value < F.col(col + "_next"), F.lit(False)).alias("goes_on"),
        F.floor(F.unix_seconds(order) / DAY_SECONDS).alias("day"),
    ).where("rises or goes_on")
    run = F.sum((~F.col("rises")).cast("int"))
    ends = [F.min(F.struct(order, "value", "rises")).alias("first"), F.max(F.struct(order, "value", "goes_on")).alias("last")]
    within = rows.withColumn("run", run.over(Window.partitionBy("region", "day").orderBy(order)))
    parts = within.groupBy("region", "day", "run").agg(*ends, F.count(F.lit(1)).alias("readings"))
    cut = F.col("first.rises") | F.col("last.goes_on")
    chain = F.sum((~F.col("first.rises")).cast("int")).over(Window.partitionBy("region").orderBy("first"))
    joined = parts.where(cut).withColumn("chain", chain).groupBy("region", "chain")
    joined = joined.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("readings").alias("readings"))
    columns = ["region", "first", "last", "readings"]
    return parts.where(~cut).select(*columns).unionByName(joined.select(*columns)).where(F.col("readings") >= least).select(
        "region",
        F.col("first.timestamp").alias("start_time"),
        F.col("last.timestamp").alias("end_time"),
        "readings",
        F.col("first.value").alias(f"start_{col}"),
        F.col("last.value").alias(f"end_{col}"),
    )


def fill_hourly_gaps(wide: DataFrame, longest: int = 24) -> DataFrame:
    """Hourly means of each region and metric, gaps of up to ``longest`` hours filled on a straight line.

    ``readings`` is 0 in filled hours.  Longer gaps stay open, and nothing is added
    before the first or after the last value.  Missing markers don't count.
    """
    hour = F.timestamp_micros(F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(HOUR_SECONDS * 1_000_000)))
    known = unpivot_readings(wide).where(F.col("value") != VENDOR_MISSING)
    hourly = known.groupBy("region", "metric", hour.alias("hour_start")).agg(F.avg("value").alias("value"), F.count("value").alias("readings"))
    series = hourly.withColumn("__own", F.struct("hour_start", "value"))
    paired = neighbor_values(series, "__own", by=("region", "metric"), order=("hour_start",), nxt="__next")
    seconds = lambda c: F.unix_seconds(F.col(c))
    hours = F.coalesce((seconds("__next.hour_start") - seconds("hour_start")) / HOUR_SECONDS, F.lit(1)).cast("int")
    steps = F.sequence(F.lit(0), F.when(hours <= longest + 1, hours - 1).otherwise(0))
    filled = paired.withColumn("__hours", hours).withColumn("__step", F.explode(steps))
    rising = F.col("value") + (F.col("__next.value") - F.col("value")) * F.col("__step") / F.col("__hours")
    own = F.col("__step") == 0
    return filled.select(
        "region",
        "metric",
        F.timestamp_seconds(seconds("hour_start") + F.col("__step") * HOUR_SECONDS).alias("hour_start"),
        F.when(own, F.col("value")).otherwise(rising).alias("value"),
        F.when(own, F.col("readings")).otherwise(0).alias("readings"),
    )
