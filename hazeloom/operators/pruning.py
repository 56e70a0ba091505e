"""Data-skipping filters that limit a scan to what a batch needs. A late row adds its own day, not every day since."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.functions.values import any_of, as_column

# Inclusive (start, end) ranges, in days since the Unix epoch.
DayRanges = Sequence[tuple[int, int]]
# Above this limit the closest ranges are merged, which keeps the predicate short and can only widen the scan.
MAX_DAY_RANGES = 16
# Epoch days of 0001-01-01 and 9999-12-31, between which timestamp strings sort chronologically.
_FIRST_TEXT_DAY = -719_162
_LAST_TEXT_DAY = 2_932_896


def collect_day_ranges(
    df: DataFrame, start_col: Column | str, end_col: Column | str | None = None
) -> DayRanges:
    """Collect day ranges covering ``start_col`` (through ``end_col`` if given). Fetches at most one row per day."""
    start, end = (
        F.unix_date(as_column(ts).cast("date"))
        for ts in (start_col, start_col if end_col is None else end_col)
    )
    intervals = (
        df.groupBy(start.alias("start"))
        .agg(F.max(end).alias("end"))
        .dropna()
        .toArrow()
        .sort_by("start")
    )
    if not len(intervals):
        return []
    starts = intervals["start"].to_numpy()
    ends = np.maximum.accumulate(intervals["end"].to_numpy())
    gaps = starts[1:] - ends[:-1]
    largest_gap_indices = np.argsort(-gaps, kind="stable")[: MAX_DAY_RANGES - 1]
    split_indices = np.sort(largest_gap_indices[gaps[largest_gap_indices] > 1])
    return list(
        zip(
            starts[[0, *split_indices + 1]].tolist(),
            ends[[*split_indices, -1]].tolist(),
        )
    )


def date_in_ranges(date: Column, day_ranges: DayRanges) -> Column:
    return any_of(
        [
            F.lit(False),
            *(date.between(_date(start), _date(end)) for start, end in day_ranges),
        ]
    )


def time_text_in_ranges(time_text: Column, day_ranges: DayRanges) -> Column:
    """Check whether a ``yyyy-MM-ddTHH:mm:ss`` string falls in any of the day ranges, without parsing it."""
    if (
        day_ranges
        and not _FIRST_TEXT_DAY
        <= day_ranges[0][0]
        <= day_ranges[-1][1]
        <= _LAST_TEXT_DAY
    ):
        return F.lit(True)
    bounds = [
        (_date(start).cast("string"), F.concat(_date(end).cast("string"), F.lit("U")))
        for start, end in day_ranges
    ]
    return any_of([F.lit(False), *(time_text.between(*pair) for pair in bounds)])


def prune_by_id_range(stored: DataFrame, batch: DataFrame, id_col: str) -> DataFrame:
    """Return the stored rows whose ``id_col`` is between the batch's minimum and maximum, inclusive."""
    min_id, max_id = batch.agg(F.min(id_col), F.max(id_col)).first()
    return stored.where(F.col(id_col).between(min_id, max_id))


def _date(epoch_day: int) -> Column:
    return F.date_from_unix_date(F.lit(epoch_day))
