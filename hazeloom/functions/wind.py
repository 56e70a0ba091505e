"""Convert wind direction labels to angles and vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeloom.functions.values import as_column

# The sixteen points of the compass, clockwise from north.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)


def compass_degrees(label: Column | str) -> Column:
    """Convert a label to degrees clockwise from north, or null if it does not exactly match a compass point."""
    position = F.array_position(F.lit(list(COMPASS_POINTS)), as_column(label))
    return (F.nullifzero(position) - 1) * (360 / len(COMPASS_POINTS))


def lenient_degrees(label: Column | str) -> Column:
    """Convert a label to degrees, ignoring case and padding. Null and unknown labels default to north."""
    normalized_label = F.upper(F.regexp_replace(label, r"(?U)^\s+|\s+\z", ""))
    return F.coalesce(
        compass_degrees(label), compass_degrees(normalized_label), F.lit(0.0)
    )


def wind_vector(speed: Column, degrees: Column) -> dict[str, Column]:
    """Return the wind components along the north axis (``wind_u``) and the east axis (``wind_v``)."""
    angle = F.radians(degrees)
    return {"wind_u": speed * F.cos(angle), "wind_v": speed * F.sin(angle)}
