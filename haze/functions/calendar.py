"""UTC calendar parts computed from epoch microseconds.

The arithmetic does not depend on ``spark.sql.session.timeZone``, so a date or
hour means the same on every cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(_col(ts).cast("timestamp"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    us = epoch_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(_DAY_US))) / F.lit(_DAY_US)).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0 to 23."""
    return (F.pmod(epoch_micros(ts), F.lit(_DAY_US)) / F.lit(_HOUR_US)).cast("int")


def utc_text(ts) -> Column:
    """Instant as UTC text ``yyyy-MM-dd HH:mm:ss``; NULL stays NULL."""
    secs = F.floor(F.pmod(epoch_micros(ts), F.lit(_DAY_US)) / F.lit(1_000_000))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(secs / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
    )


def add_calendar_parts(df, ts: str = "timestamp", date: str = "date", hour: str = "hour"):
    """Adds the UTC ``date`` and ``hour`` of ``ts`` to every row."""
    return df.withColumns({date: utc_date(ts), hour: utc_hour(ts)})
