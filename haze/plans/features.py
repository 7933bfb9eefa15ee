"""The feature pipeline: wide readings to the 12-column feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.functions.calendar import add_calendar_parts
from haze.operators.clean import cap_outliers, replace_outliers, stats_exprs, zscore
from haze.operators.sequence import DAY_SECONDS, neighbor_values
from haze.schemas import FEATURE_COLUMNS, MEASURES
from haze.session import materialize_observed


def lag_and_rate(df: DataFrame, col: str = "PM2_5", by=("region",), bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Adds ``<col>_lag1`` (previous row of the series) and ``<col>_rate_change`` (fractional change).

    The rate is NULL where the lag is NULL or 0; afterwards NULL lag and rate
    become 0.0, so a series' first row has lag 0.0 and rate 0.0.
    """
    lag, rate = col + "_lag1", col + "_rate_change"
    x = neighbor_values(df, col, by=by, order=("timestamp",), prev=lag, bucket_seconds=bucket_seconds)
    x = x.withColumn(rate, F.try_divide(F.col(col) - F.col(lag), F.nullif(F.col(lag), F.lit(0.0))))
    return x.fillna({lag: 0.0, rate: 0.0})


def clean_features(wide: DataFrame, cols=MEASURES, outliers: str = "replace", k: float = 3.0, materialize_input: bool = True) -> DataFrame:
    """The feature table without the lag and its rate, for analyses that need no order of rows.

    1. NULL measures become the column mean; 2. values outside m +/- k*s are
    replaced by m (``outliers="replace"``) or clamped (``"cap"``); 3. z-scores
    with statistics recomputed after step 2; 4. UTC date and hour.

    The wide input is first written under the shared checkpoint folder
    (``materialize_input``), with the step 1 statistics observed during that
    write; later passes read the written table instead of recomputing its lineage.
    """
    stats = None
    if materialize_input:
        wide, stats = materialize_observed(wide, stats_exprs(cols), "wide")
    step = replace_outliers if outliers == "replace" else cap_outliers
    return add_calendar_parts(zscore(step(wide, cols, k, stats), cols))


def engineer_features(
    wide: DataFrame,
    cols=MEASURES,
    outliers: str = "replace",
    k: float = 3.0,
    by=("region",),
    bucket_seconds: int = DAY_SECONDS,
    materialize_input: bool = True,
) -> DataFrame:
    """Wide readings to the feature table: ``clean_features``, then the previous PM2.5
    in the same region and its fractional change, NULLs set to 0.0.
    """
    cleaned = clean_features(wide, cols, outliers, k, materialize_input)
    return lag_and_rate(cleaned, "PM2_5", by=by, bucket_seconds=bucket_seconds).select(*FEATURE_COLUMNS)
