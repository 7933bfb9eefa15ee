"""Column expressions: parsing, UTC calendar parts and AQI classes."""
from haze.functions.calendar import add_calendar_parts, epoch_micros, utc_date, utc_hour, utc_text
from haze.functions.parsing import (
    nan_to_null,
    parse_decimal_comma,
    parse_offset_timestamp,
    parse_plain_number,
    parse_utc_timestamp,
    parse_vendor_timestamp,
)

__all__ = [
    "add_calendar_parts",
    "epoch_micros",
    "nan_to_null",
    "parse_decimal_comma",
    "parse_offset_timestamp",
    "parse_plain_number",
    "parse_utc_timestamp",
    "parse_vendor_timestamp",
    "utc_date",
    "utc_hour",
    "utc_text",
]
