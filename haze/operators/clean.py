"""Whole-table statistics, imputation, outlier handling and z-scores.

Each step computes the statistics of all measures with one global aggregate
(partial aggregation on every task, one row at the end) and applies them to
the rows as literals.  The one-row result is all that reaches the driver, and
the later plan no longer repeats the statistics' subtree.  A column without
values yields NULL statistics and is left alone instead of failing.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.functions.parsing import nan_to_null
from haze.schemas import KEY, MEASURES


def _stat(c: str, name: str) -> str:
    return f"__{name}_{c}"


def stats_exprs(cols=MEASURES) -> list:
    """Aggregates giving count, mean and sample standard deviation of each column, and the row count."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(_stat(c, "n")),
            F.avg(c).alias(_stat(c, "mean")),
            F.stddev_samp(c).alias(_stat(c, "sd")),
        ]
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    return aggs


def measure_stats(df: DataFrame, cols=MEASURES) -> DataFrame:
    """One row with count, mean and sample standard deviation of each column."""
    return df.agg(*stats_exprs(cols))


def column_stats(df: DataFrame, cols=MEASURES) -> DataFrame:
    """Count, mean and sample standard deviation per measure, ignoring NULLs.

    One row per measure (``measure, n, mean, stddev``); mean is NULL without
    values and stddev NULL with fewer than two.
    """
    s = measure_stats(df, cols)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("measure"),
                F.col(_stat(c, "n")).alias("n"),
                F.col(_stat(c, "mean")).alias("mean"),
                F.col(_stat(c, "sd")).alias("stddev"),
            )
            for c in cols
        ]
    )
    return s.select(F.inline(rows))


def stats_of(df: DataFrame, cols=MEASURES, row=None) -> dict:
    """Count, mean and sample sd of each column, and the row count, as Python values.

    ``row`` is an already computed result of ``stats_exprs`` (for example one
    observed while the frame was written); otherwise one aggregate runs.
    """
    row = row if row is not None else measure_stats(df, cols).first()
    out = {"rows": row["__rows"]}
    for c in cols:
        out[c] = (row[_stat(c, "n")], row[_stat(c, "mean")], row[_stat(c, "sd")])
    return out


def _lit(v) -> F.Column:
    return F.lit(v).cast("double")


def imputed_sd(n: int, mean, sd, rows: int):
    """Sample sd of a column after its NULLs were set to its mean.

    Filling with the mean adds rows with zero deviation, so the sum of squared
    deviations stays that of the observed values while the divisor grows to
    all rows minus one.  This gives the statistic without a second pass.
    """
    if mean is None or rows < 2:
        return None
    m2 = sd * sd * (n - 1) if sd is not None else 0.0
    return math.sqrt(m2 / (rows - 1))


def impute_mean(df: DataFrame, cols=MEASURES) -> DataFrame:
    """NULL measures become the whole-table mean of their column; all-NULL columns stay NULL."""
    st = stats_of(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), _lit(st[c][1])) for c in cols})


def bounds(df: DataFrame, cols=MEASURES, k: float = 3.0, stats=None) -> dict:
    """Per column ``(m, s, lower, upper)``: imputation mean, sd of the imputed column, m -/+ k*s."""
    st = stats_of(df, cols, stats)
    out = {}
    for c in cols:
        n, m, sd = st[c]
        s_imp = imputed_sd(n, m, sd, st["rows"])
        lo = m - k * s_imp if s_imp is not None else None
        hi = m + k * s_imp if s_imp is not None else None
        out[c] = (m, s_imp, lo, hi)
    return out


def _bounded(df: DataFrame, cols, k: float, mode: str, stats=None) -> DataFrame:
    """Imputes, then replaces (``mode='replace'``) or clamps (``'cap'``) values outside m +/- k*s.

    m is the imputation mean and s the sample sd of the imputed column, both
    over all rows with the outliers included; one pass, no recomputation.
    """
    exprs = {}
    for c, (m, sd, lo, hi) in bounds(df, cols, k, stats).items():
        x = F.coalesce(F.col(c), _lit(m))
        if sd is None:
            exprs[c] = x
        elif mode == "replace":
            exprs[c] = F.when((x < _lit(lo)) | (x > _lit(hi)), _lit(m)).otherwise(x)
        else:
            exprs[c] = F.when(x < _lit(lo), _lit(lo)).when(x > _lit(hi), _lit(hi)).otherwise(x)
    return df.withColumns(exprs)


def replace_outliers(df: DataFrame, cols=MEASURES, k: float = 3.0, stats=None) -> DataFrame:
    """Mean imputation, then values strictly outside m +/- k*s become m.

    ``stats`` optionally passes precomputed ``stats_exprs`` results of ``df``.
    """
    return _bounded(df, cols, k, "replace", stats)


def cap_outliers(df: DataFrame, cols=MEASURES, k: float = 3.0, stats=None) -> DataFrame:
    """Mean imputation, then values are clamped into [m - k*s, m + k*s]."""
    return _bounded(df, cols, k, "cap", stats)


def outlier_report(df: DataFrame, cols=MEASURES, k: float = 3.0, keys=KEY) -> DataFrame:
    """Every imputed reading outside m +/- k*s, with its bounds and replacement.

    Rows ``(keys..., measure, value, lower, upper, replacement)``; measures
    whose s is NULL give none.
    """
    entries = []
    for c, (m, sd, lo, hi) in bounds(df, cols, k).items():
        if sd is None:
            continue
        entries.append(
            F.struct(
                F.lit(c).alias("measure"),
                F.coalesce(F.col(c), _lit(m)).alias("value"),
                _lit(lo).alias("lower"),
                _lit(hi).alias("upper"),
                _lit(m).alias("replacement"),
            )
        )
    if not entries:
        empty = [F.lit(None).cast("string").alias("measure")]
        empty += [F.lit(None).cast("double").alias(c) for c in ("value", "lower", "upper", "replacement")]
        return df.select(*keys, *empty).where(F.lit(False))
    long = df.select(*keys, F.inline(F.array(*entries)))
    return long.where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))


def zscore(df: DataFrame, cols=MEASURES, suffix: str = "_zscore") -> DataFrame:
    """Adds ``<col>_zscore`` = (x - mean) / sample sd, NULL where sd is NULL or 0."""
    st = stats_of(df, cols)
    z = {}
    for c in cols:
        _, mean, sd = st[c]
        if mean is None or sd is None or sd == 0.0:
            z[c + suffix] = _lit(None)
        else:
            z[c + suffix] = (F.col(c) - _lit(mean)) / _lit(sd)
    return df.withColumns(z)


def null_sentinels(df: DataFrame, cols, sentinel: float) -> DataFrame:
    """The missing-value marker ``sentinel`` becomes NULL in ``cols``."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in cols})


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Drops rows with a NULL in any column of ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def cast_readings(df: DataFrame, measures=MEASURES, ts: str = "timestamp") -> DataFrame:
    """Measures as doubles (NaN and unparseable text as NULL) and the time as a timestamp.

    Text timestamps are read as ISO instants; a value that does not parse
    becomes NULL instead of failing.
    """
    exprs = {c: nan_to_null(F.col(c).try_cast("double")) for c in measures if c in df.columns}
    if ts in df.columns:
        exprs[ts] = F.col(ts).try_cast("timestamp")
    return df.withColumns(exprs)
