"""Ordered per-series windows that stay balanced when one series is huge.

A window partitioned only by region sends a whole region to one task, and a
dense network can hold a large share of all rows.  These operators instead
partition each series into time buckets, evaluate the window inside each
``(series, bucket)`` slice, and repair the rows next to a slice edge from a
small per-bucket summary:

* lag / lead need the last (first) value of the previous (next) non-empty
  bucket: one ``max_by`` / ``min_by`` aggregate row per bucket;
* a mean over the previous ``n - 1`` rows needs at most ``n - 1`` tail values
  of earlier buckets: the last ``n - 1`` rows of each bucket, gathered from at
  most ``n - 1`` buckets back;
* a mean over a time span re-sends the rows of the span before each bucket into
  that bucket (a halo); with buckets at least as wide as the span each row is
  sent at most once more.

Summaries hold a bounded number of values per bucket, so their size follows
the number of buckets, not the number of rows.  All results equal the
unbucketed window exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haze.functions.calendar import epoch_micros
from haze.session import materialize

DAY_SECONDS = 86_400
HOUR_SECONDS = 3_600


def _bucket(ts, seconds: int) -> Column:
    us = epoch_micros(ts)
    size = F.lit(int(seconds) * 1_000_000)
    return ((us - F.pmod(us, size)) / size).cast("long")


def _attach(df: DataFrame, summary: DataFrame, cols, keep) -> DataFrame:
    """Left join of ``summary`` onto ``df`` on ``cols`` (NULL-safe), keeping ``keep`` columns."""
    s = summary.select(*[F.col(c).alias("__j_" + c) for c in cols], *keep)
    cond = F.lit(True)
    for c in cols:
        cond = cond & df[c].eqNullSafe(s["__j_" + c])
    return df.join(s, cond, "left").drop(*["__j_" + c for c in cols])


def neighbor_values(
    df: DataFrame,
    value: str,
    by=("region",),
    order=("timestamp",),
    prev: str | None = None,
    nxt: str | None = None,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Adds the previous (``prev``) and/or next (``nxt``) ``value`` within each series.

    Rows are ordered by ``order`` (whose first column is the timestamp used for
    bucketing and which must be unique within a series); NULL at the series
    ends.  ``by=()`` orders the whole table as one series.
    """
    by, order = list(by), list(order)
    ts = order[0]
    b = "__bucket"
    x = df.withColumn(b, _bucket(ts, bucket_seconds))
    ordering = F.struct(*order)
    summary = x.groupBy(*by, b).agg(
        F.max_by(F.col(value), ordering).alias("__last"),
        F.min_by(F.col(value), ordering).alias("__first"),
    )
    ws = Window.partitionBy(*by).orderBy(b) if by else Window.orderBy(b)
    summary = summary.select(
        *by,
        b,
        F.lag("__last").over(ws).alias("__prev_tail"),
        F.lead("__first").over(ws).alias("__next_head"),
    )
    j = _attach(x, summary, by + [b], ["__prev_tail", "__next_head"])
    w = Window.partitionBy(*by, b).orderBy(*order)
    exprs = {}
    if prev:
        exprs[prev] = F.when(F.lag(F.lit(1)).over(w).isNull(), F.col("__prev_tail")).otherwise(
            F.lag(F.col(value)).over(w)
        )
    if nxt:
        exprs[nxt] = F.when(F.lead(F.lit(1)).over(w).isNull(), F.col("__next_head")).otherwise(
            F.lead(F.col(value)).over(w)
        )
    return j.withColumns(exprs).drop(b, "__prev_tail", "__next_head")


def number_rows(df: DataFrame, order, name: str = "row_number") -> DataFrame:
    """``df`` with ``name``, each row's place in ``order`` over the whole table, from 1.

    Rows are range-partitioned by ``order`` and written once, so that the slices
    stay as they are.  Each slice numbers its own rows and adds the row counts of the
    slices before it.  Rows equal in ``order`` follow each other in any order.
    """
    order = list(order)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(df.repartitionByRange(parts, *order).withColumn("__slice", F.spark_partition_id()), "ordered")
    counts = sliced.groupBy("__slice").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("__slice", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    own = F.row_number().over(Window.partitionBy("__slice").orderBy(*order))
    return sliced.join(F.broadcast(before), "__slice").withColumn(name, own + F.col("__before")).drop("__slice", "__before")


def lag_feature(
    df: DataFrame,
    value: str = "PM2_5",
    by=(),
    order=("timestamp", "region"),
    out: str | None = None,
    bucket_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Adds ``<value>_lag1``, the previous row's value in ``order`` within ``by``.

    With the default ``by=()`` the order is global: all regions by timestamp,
    ties broken by region, whatever the gap.
    """
    return neighbor_values(df, value, by=by, order=order, prev=out or f"{value}_lag1", bucket_seconds=bucket_seconds)


def _non_null_sum_count(arr: Column):
    vals = F.filter(arr, lambda v: v.isNotNull())
    total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)
    return total, F.size(vals)


def rolling_mean_rows(
    df: DataFrame,
    value: str = "PM2_5",
    by=("region",),
    order=("timestamp",),
    rows: int = 24,
    out: str = "avg_pm25_24h",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Adds the mean of ``value`` over each row and the ``rows - 1`` rows before it in its series.

    Short frames at a series start count as they are; NULL values are skipped
    like ``avg`` does.  Exact for any gap pattern: a frame reaching back across
    sparse buckets takes its missing rows from the tails of up to ``rows - 1``
    earlier buckets.
    """
    by, order = list(by), list(order)
    ts = order[0]
    back = rows - 1
    b = "__bucket"
    x = df.withColumn(b, _bucket(ts, bucket_seconds))
    w = Window.partitionBy(*by, b).orderBy(*order)
    if back == 0:
        return x.withColumn(out, F.col(value).cast("double")).drop(b)
    w_desc = Window.partitionBy(*by, b).orderBy(*[F.col(c).desc() for c in order])
    tails = (
        x.withColumn("__rd", F.row_number().over(w_desc))
        .where(F.col("__rd") <= back)
        .groupBy(*by, b)
        .agg(F.array_sort(F.collect_list(F.struct(*order, F.col(value).alias("__v")))).alias("__tail"))
    )
    wb = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(b).rowsBetween(-back, -1)
    halos = tails.select(
        *by,
        b,
        F.transform(
            F.flatten(F.collect_list(F.col("__tail")).over(wb)),
            lambda s: s["__v"],
        ).alias("__halo_all"),
    ).select(
        *by,
        b,
        F.slice("__halo_all", F.greatest(F.size("__halo_all") - F.lit(back) + 1, F.lit(1)), back).alias("__halo"),
    )
    j = _attach(x, halos, by + [b], ["__halo"])
    frame = w.rowsBetween(-back, 0)
    rn = F.row_number().over(w)
    in_sum = F.sum(F.col(value).cast("double")).over(frame)
    in_cnt = F.count(F.col(value)).over(frame)
    j = j.withColumns({"__rn": rn, "__in_sum": in_sum, "__in_cnt": in_cnt})
    need = F.lit(rows) - F.col("__rn")
    halo = F.coalesce(F.col("__halo"), F.array().cast("array<double>"))
    part = F.slice(halo, F.greatest(F.size(halo) - need + 1, F.lit(1)), F.greatest(need, F.lit(1)))
    h_sum, h_cnt = _non_null_sum_count(part)
    use_halo = F.col("__rn") < F.lit(rows)
    total = F.col("__in_sum") + F.when(use_halo, h_sum).otherwise(F.lit(0.0))
    count = F.col("__in_cnt") + F.when(use_halo, h_cnt).otherwise(F.lit(0))
    total = F.when(F.col("__in_sum").isNull(), F.when(use_halo & (h_cnt > 0), h_sum)).otherwise(total)
    return j.withColumn(out, F.when(count > 0, total / count)).drop(b, "__halo", "__rn", "__in_sum", "__in_cnt")


def rolling_mean_time(
    df: DataFrame,
    value: str = "PM2_5",
    by=("region",),
    ts: str = "timestamp",
    span_seconds: int = DAY_SECONDS,
    out: str = "avg_pm25_24h",
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Adds the mean of ``value`` over the rows of the series with time in (t - span, t].

    Bounds are compared in microseconds and the row itself always counts.
    Rows are bucketed by time; each bucket also receives, as a halo, the rows
    of the span before it, so a dense series is split across many tasks.
    """
    by = list(by)
    bucket_seconds = bucket_seconds or max(span_seconds, DAY_SECONDS)
    span_us = int(span_seconds) * 1_000_000
    bucket_us = int(bucket_seconds) * 1_000_000
    b, t, own, us = "__bucket", "__target", "__own", "__us"
    x = df.withColumns({b: _bucket(ts, bucket_seconds), us: epoch_micros(ts)})
    last_target = ((F.col(us) + F.lit(span_us - 1) - F.pmod(F.col(us) + F.lit(span_us - 1), F.lit(bucket_us))) / F.lit(bucket_us)).cast("long")
    halo = (
        x.where(last_target > F.col(b))
        .withColumn(t, F.explode(F.sequence(F.col(b) + 1, last_target)))
        .withColumn(own, F.lit(False))
    )
    mine = x.withColumns({t: F.col(b), own: F.lit(True)})
    both = mine.unionByName(halo)
    w = Window.partitionBy(*by, t).orderBy(us).rangeBetween(-(span_us - 1), 0)
    res = both.withColumn(out, F.avg(F.col(value).cast("double")).over(w))
    return res.where(F.col(own)).drop(b, t, own, us)


def top_k_per_group(
    df: DataFrame,
    k: int,
    by=("region",),
    order=None,
    ts: str = "timestamp",
    rank: str = "rank",
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Keeps the first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    Candidates are first cut to ``k`` per (group, time bucket), so the final
    ranking of a group sees at most ``k`` rows per bucket instead of the whole
    group.  ``order`` (default: PM2.5 descending, then earlier time) must be a
    total order within a group for a fixed result.
    """
    by = list(by)
    order = list(order) if order is not None else [F.col("PM2_5").desc(), F.col(ts).asc()]
    b = "__bucket"
    x = df.withColumn(b, _bucket(ts, bucket_seconds))
    cand = x.withColumn("__r", F.row_number().over(Window.partitionBy(*by, b).orderBy(*order))).where(
        F.col("__r") <= k
    )
    ranked = cand.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    return ranked.where(F.col(rank) <= k).drop(b, "__r")
