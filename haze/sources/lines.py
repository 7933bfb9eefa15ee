"""Raw metric lines ``yyyy-MM-dd HH:mm:ss,region,metric,value``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haze.functions.calendar import utc_text
from haze.functions.parsing import parse_plain_number, parse_utc_timestamp
from haze.schemas import METRIC_OF_MEASURE


def line_fields(line) -> dict[str, Column]:
    """Typed fields of a raw line: ``timestamp``, ``region``, ``metric``, ``value``.

    The line is split at every comma.  The timestamp must be exactly
    ``yyyy-MM-dd HH:mm:ss`` (UTC); region and metric are kept as written; the
    value must be a plain decimal number, so ``NaN``, ``n/a`` and empty give
    NULL and a decimal comma cuts the number short.  Missing fields are NULL and
    fields after the fourth are ignored.
    """
    parts = F.split(F.col(line) if isinstance(line, str) else line, ",", -1)
    return {
        "timestamp": parse_utc_timestamp(F.get(parts, 0)),
        "region": F.get(parts, 1),
        "metric": F.get(parts, 2),
        "value": parse_plain_number(F.get(parts, 3)),
    }


def parse_lines(df: DataFrame, line: str = "line", keep=("line_id", "file_name", "arrived_at")) -> DataFrame:
    """One typed row per raw line; malformed parts are NULL and no row is lost."""
    keep = [c for c in keep if c in df.columns]
    return df.select(*keep, *[e.alias(n) for n, e in line_fields(line).items()])


#: Checks a line must pass to give a usable reading, in the order they are tried.
LINE_CHECKS = ("bad_timestamp", "unknown_metric", "bad_value")


def line_rejects(df: DataFrame, line: str = "line") -> DataFrame:
    """Lines that cannot give a usable reading, with the first failing check as ``reason``."""
    f = line_fields(line)
    known = f["metric"].isin(*METRIC_OF_MEASURE.values())
    reason = (
        F.when(f["timestamp"].isNull(), F.lit("bad_timestamp"))
        .when(~F.coalesce(known, F.lit(False)), F.lit("unknown_metric"))
        .when(f["value"].isNull(), F.lit("bad_value"))
    )
    out = df.select("line_id", "file_name", F.col(line).alias("line"), reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def double_text(value) -> Column:
    """Shortest decimal text of a double with at least one digit after the point (``13.0``)."""
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def encode_line(ts, region, metric, value) -> Column:
    """Stream text of a long reading; a NULL field becomes empty text and keeps its place."""

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    return F.concat_ws(
        ",",
        F.coalesce(utc_text(ts), F.lit("")),
        F.coalesce(c(region), F.lit("")),
        F.coalesce(c(metric), F.lit("")),
        F.coalesce(double_text(value), F.lit("")),
    )


def encode_lines(df: DataFrame, keep=("file_name", "line_no", "metric")) -> DataFrame:
    """Adds nothing but ``line``: each long reading as ``yyyy-MM-dd HH:mm:ss,region,metric,value``."""
    keep = [c for c in keep if c in df.columns]
    return df.select(*keep, encode_line("timestamp", "region", "metric", "value").alias("line"))
