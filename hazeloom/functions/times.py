"""Date and time functions for timezone-naive timestamps (``timestamp_ntz``).

``date_format`` and ``date_trunc`` convert through the session time zone, which shifts timestamps that fall in
a DST gap. This module never applies them to timestamps, so results are independent of the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeloom.functions.values import as_column
from hazeloom.schema import TIME_PARTS

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-5][0-9]:[0-5][0-9]"
# Accepted timestamp formats for documents, payloads and range bounds.
DOCUMENT_TIME_PATTERN = rf"^{_DATE}T{_TIME}\z"
PAYLOAD_TIME_PATTERN = rf"^{_DATE}[T ]{_TIME}\z"
DATE_OR_TIME_PATTERN = rf"^{_DATE}(?:[T ]{_TIME})?\z"


def parse_time(text: Column | str, spelling: str = DOCUMENT_TIME_PATTERN) -> Column:
    """Parse a timestamp, returning null if it is invalid or does not match the ``spelling`` regex."""
    text = as_column(text)
    return F.when(text.rlike(spelling), text.try_cast("timestamp_ntz"))


def time_from_parts(
    year: Column | str, month: Column | str, day: Column | str, hour: Column | str
) -> Column:
    """Build a timestamp at the start of the hour, or null if the parts are invalid or outside years 1 to 9999."""
    in_range = as_column(year).between(1, 9999) & as_column(hour).between(0, 23)
    return F.when(
        in_range, F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0))
    )


def time_parts(ts: Column | str) -> dict[str, Column]:
    return dict(
        zip(TIME_PARTS, (F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts)))
    )


def time_text(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, truncating fractional seconds."""
    return F.replace(
        F.substring(as_column(ts).cast("string"), 1, 19), F.lit(" "), F.lit("T")
    )


def month_label(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.substring(as_column(ts).cast("date").cast("string"), 1, 7)


def hours_since_epoch(ts: Column | str) -> Column:
    """Return whole hours since the Unix epoch, treating every day as 24 hours."""
    return F.unix_date(as_column(ts).cast("date")).cast("bigint") * 24 + F.hour(ts)


def day_name(day_of_week: Column | str) -> Column:
    """Return the English name for a weekday index (0 = Monday)."""
    return F.get(F.lit(list(DAY_NAMES)), as_column(day_of_week))


def season(month: Column) -> Column:
    """Map a month to its meteorological season in the northern hemisphere."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .when(month.isNotNull(), "Autumn")
    )


def encode_cyclical(name: str, value: Column, period: int) -> dict[str, Column]:
    """Encode a cyclical feature as sine and cosine, so the end of the period is adjacent to its start."""
    angle = F.lit(2 * math.pi) * value / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


def calendar_features(ts: Column | str) -> dict[str, Column]:
    """Derive model features from a reading's timestamp."""
    return {
        "hour_of_day": F.hour(ts),
        "day_of_week": F.weekday(ts),
        **encode_cyclical("hour", F.hour(ts), 24),
        **encode_cyclical("month", F.month(ts), 12),
    }


def utc_now() -> Column:
    """Return the current query timestamp in UTC, for audit columns."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
