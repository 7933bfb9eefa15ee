"""Column expressions that turn raw text fields into typed values.

Every parser returns NULL for malformed input instead of raising, so a dirty
feed never fails a job.  Timestamps are read as UTC wall-clock text whatever
the session time zone is: the text is pinned to offset ``+00:00`` before it is
parsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain decimal number: optional sign, digits, optional point and fraction,
#: optional exponent.  NaN, infinities, thousands separators and units fail.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

#: Stream timestamp layout, exactly ``yyyy-MM-dd HH:mm:ss``.
LINE_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_number(text) -> Column:
    """Double value of ``text`` when it is a plain decimal number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_decimal_comma(text) -> Column:
    """Double value of a vendor field written with a decimal comma (``2,6``)."""
    return parse_plain_number(F.translate(F.trim(_col(text)), ",", "."))


def parse_utc_timestamp(text, pattern: str = "yyyy-MM-dd HH:mm:ss", guard: str | None = LINE_TIMESTAMP) -> Column:
    """Instant of UTC wall-clock ``text`` in ``pattern``; NULL when it does not parse.

    ``guard`` is an optional regular expression the text must match first, so
    layouts that the lenient pattern letters would accept are still refused.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit(pattern + "XXX"))
    return parsed if guard is None else F.when(t.rlike(guard), parsed)


def parse_offset_timestamp(text) -> Column:
    """Instant of ISO local time with offset, ``yyyy-MM-ddTHH:mm:ss+hh:mm``."""
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def parse_vendor_timestamp(date, time) -> Column:
    """Vendor ``Date`` and ``Time`` fields, day first with a dotted time, as a UTC instant.

    ``10/03/2025`` and ``18.00.00`` give 2025-03-10 18:00 UTC; one- or two-digit
    day, month, hour, minute and second are accepted with a four-digit year.
    Impossible dates, other layouts or a NULL part give NULL.
    """
    joined = F.concat(_col(date), F.lit(" "), _col(time))
    return parse_utc_timestamp(
        joined,
        pattern="d/M/yyyy H.m.s",
        guard=r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}\.[0-9]{1,2}\.[0-9]{1,2}$",
    )


def nan_to_null(c) -> Column:
    """NULL where a double is NaN, so NaN never wins a maximum or passes a bound."""
    x = _col(c)
    return F.when(~F.isnan(x), x)
