"""Time-range queries: a filter for a single range, or a range join for a table of ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeloom.execution import materialize, run_concurrently
from hazeloom.functions.times import DATE_OR_TIME_PATTERN, parse_time, time_text
from hazeloom.functions.values import double_measures, finite
from hazeloom.operators.keyed import union_all
from hazeloom.operators.layouts import to_readings
from hazeloom.operators.lookups import StationGroups, has_station
from hazeloom.operators.pruning import (
    DayRanges,
    date_in_ranges,
    time_text_in_ranges,
    collect_day_ranges,
)
from hazeloom.operators.ranking import SortOrder
from hazeloom.operators.relational import RelationalTables
from hazeloom.operators.series import Series
from hazeloom.operators.skew import salted_join
from hazeloom.operators.windows import (
    AVERAGE_SIZES,
    SERIES_ORDER,
    add_moving_averages,
    filter_with_station_and_time,
)
from hazeloom.schema import DOCUMENT_BACKEND, FIELDS, RELATIONAL_BACKEND

# Rows per join key in ``range_join``. Each range is compared with fewer than twice this many non-matching rows.
_CHUNK_ROWS = 64
# Readings reach the sort only if a range in their scope overlaps their period. Period numbers wrap around
# after this many days, so even an open-ended range covers a bounded number of periods.
_CYCLE_DAYS = 4_096


def filter_time_range(
    readings: DataFrame, start: str, end: str, station: str | None = None
) -> DataFrame:
    """Filter flat readings to an inclusive time range and optional station. A date-only bound means midnight.

    The bounds are also applied to ``time_text`` so they can be pushed down to a document scan.
    """
    start_ts, end_ts = (
        parse_time(F.lit(bound), DATE_OR_TIME_PATTERN) for bound in (start, end)
    )
    in_range = F.col("time_text").between(
        time_text(start_ts), time_text(end_ts)
    ) & F.col("ts").between(start_ts, end_ts)
    return readings.where(
        in_range & (F.col("station") == station) if station else in_range
    )


def get_requested_day_ranges(requests: DataFrame) -> DayRanges:
    """Return day ranges covering all range requests, for pruning store scans."""
    return collect_day_ranges(_with_valid_bounds(requests), "start", "end")


def range_join(ranges: DataFrame, df: DataFrame, tie_order: SortOrder) -> DataFrame:
    """Join each range to the rows in its ``scope`` whose ``ts`` it contains, numbering the matches as ``place``.

    ``ranges`` has ``request_id``, ``scope`` and the inclusive bounds ``start`` and ``end``.

    Joining on scope and then filtering would compare every range of a hot station with all of its rows.
    Instead, the bounds are sorted together with the rows, which maps each range to an interval of row numbers.
    The join cost then scales with its output, and ``place`` is computed by subtraction, without sorting the result.
    """
    bounds = [
        ranges.select(
            "request_id", "scope", F.col(bound).alias("ts"), F.lit(side).alias("side")
        )
        for bound, side in (("start", -1), ("end", 1))
    ]
    merged = materialize(union_all([df.withColumn("side", F.lit(0)), *bounds]))
    is_data_row = F.col("side") == 0
    series = Series.of(merged, ["scope"], ["ts", "side", *tie_order])
    numbered = materialize(
        series.running_total("row_no", is_data_row.cast("int")).rows()
    )

    def get_chunk_id(row_no: Column) -> Column:
        return F.floor(row_no / _CHUNK_ROWS)

    offset = F.col("before")
    last_row_no = F.col("last")
    row_no = F.col("row_no")
    range_chunks = (
        numbered.where(~is_data_row)
        .groupBy("request_id", "scope")
        .agg(F.min(row_no).alias("before"), F.max(row_no).alias("last"))
        .where(last_row_no > offset)
        .withColumn(
            "chunk",
            F.explode(F.sequence(get_chunk_id(offset + 1), get_chunk_id(last_row_no))),
        )
    )
    chunked_rows = numbered.where(is_data_row).select(
        *df.columns, row_no, get_chunk_id(row_no).alias("chunk")
    )
    matches = chunked_rows.join(range_chunks, ["scope", "chunk"]).where(
        (row_no > offset) & (row_no <= last_row_no)
    )
    return matches.select("request_id", (row_no - offset).alias("place"), *df.columns)


def answer_range_requests(
    requests: DataFrame, tables: RelationalTables, collection: DataFrame
) -> DataFrame:
    """Return one row per request and reading in its range, numbered by timestamp and then station.

    A request's scope is either one station in a store or all stations in that store.
    """
    groups, day_ranges = run_concurrently(
        requests.sparkSession,
        lambda: StationGroups.find(tables.stations, requests),
        lambda: get_requested_day_ranges(requests),
    )
    documents = to_readings(
        collection.where(time_text_in_ranges(F.col("time_text"), day_ranges))
    ).where(F.col("ts").isNotNull())
    tables = tables._replace(
        observations=tables.observations.where(
            date_in_ranges(F.col("observed_at").cast("date"), day_ranges)
        )
    )
    ranges = _resolve_ranges(requests, groups.requested)
    covered_periods = materialize(_get_covered_periods(ranges))
    candidate_dfs = [
        _get_requested_observations(tables, groups.stored, covered_periods),
        _filter_readings_by_period(
            documents.withColumn("group_id", F.lit(None)), covered_periods
        ),
    ]
    candidates = union_all(candidate_dfs).select(
        "scope", "record_id", "station", "ts", *FIELDS
    )
    return range_join(ranges, candidates, ["station", "record_id"]).drop(
        "scope", "record_id"
    )


def period_moving_averages(
    requests: DataFrame,
    readings: DataFrame,
    measure: str = "pm25",
    window_sizes: Sequence[int] = AVERAGE_SIZES,
) -> DataFrame:
    """Return one row per range request and matching reading, with trailing averages per request and station.

    ``place`` is the row number per request and station. Station names match exactly; omitting one selects all stations.
    """
    station_scope = F.concat(F.lit(":"), "station")
    all_stations_scope = F.lit("")
    scope = F.when(has_station(), station_scope).otherwise(all_stations_scope)
    ranges = _with_valid_bounds(requests).select(
        "request_id", scope.alias("scope"), "start", "end"
    )
    pruned = filter_with_station_and_time(readings).where(
        date_in_ranges(F.col("ts").cast("date"), get_requested_day_ranges(requests))
    )
    measurements = pruned.select(
        "reading_id", "station", "ts", finite(measure).alias(measure)
    )
    scoped = measurements.withColumn(
        "scope", F.explode(F.array(station_scope, all_stations_scope))
    )
    candidates = _filter_scoped_rows_by_period(scoped, _get_covered_periods(ranges))
    matches = materialize(
        range_join(ranges, candidates, ["reading_id"]).drop("scope", "place")
    )
    series = Series.of(matches, ["request_id", "station"], SERIES_ORDER).running_total(
        "place", F.lit(1)
    )
    averages = add_moving_averages(series, measure, window_sizes).rows()
    return averages.select(
        "request_id",
        "reading_id",
        "station",
        "ts",
        "place",
        measure,
        *[f"avg_{n}" for n in window_sizes],
    )


def _filter_readings_by_period(
    readings: DataFrame, covered_periods: DataFrame
) -> DataFrame:
    """Explode each reading into its station and all-stations scopes, keeping those where its period is requested."""
    scoped = readings.withColumn(
        "scope", F.explode(F.array(_station_scope("layout"), "layout"))
    )
    return _filter_scoped_rows_by_period(scoped, covered_periods)


def _filter_scoped_rows_by_period(
    scoped: DataFrame, covered_periods: DataFrame
) -> DataFrame:
    """Return the rows whose period is requested for their scope.

    The cycle length bounds the number of all-stations periods. They are broadcast, so only the
    station-scoped copy of a reading may need to be shuffled before it is filtered.
    """
    join_keys = ["scope", "period"]
    all_stations_periods = F.broadcast(
        covered_periods.where(~_is_station_scope()).withColumn("asked", F.lit(True))
    )
    df = scoped.withColumn("period", _period_bucket("ts")).join(
        all_stations_periods, join_keys, "left"
    )
    # Make the join key depend on the broadcast join; otherwise Spark would move the semi join ahead of it.
    df = df.withColumn(
        "period", F.when(_is_station_scope() | F.col("asked"), F.col("period"))
    )
    return (
        df.where(F.col("period").isNotNull())
        .join(covered_periods, join_keys, "left_semi")
        .select(*scoped.columns)
    )


def _get_requested_observations(
    tables: RelationalTables, stations: DataFrame, covered_periods: DataFrame
) -> DataFrame:
    """Filter observations by period before joining their measures, so a small batch never shuffles the whole store."""
    observations = salted_join(
        tables.observations, stations, ["station_id"], ["observation_id"]
    ).withColumns({"layout": F.lit(RELATIONAL_BACKEND), "ts": F.col("observed_at")})
    filtered = materialize(
        _filter_readings_by_period(observations, covered_periods).select(
            "observation_id", "scope", "station", "ts"
        )
    )
    enriched = filtered
    for child_table in (tables.pollutant_readings, tables.weather_readings):
        enriched = enriched.join(
            child_table.join(filtered, "observation_id", "left_semi"), "observation_id"
        )
    return enriched.withColumns(
        double_measures() | {"record_id": F.col("observation_id").cast("string")}
    )


def _station_scope(store_col: str) -> Column:
    """Build the scope key for a single station. The all-stations scope is just the store name."""
    station = F.when(
        F.col(store_col) == RELATIONAL_BACKEND, F.col("group_id").cast("string")
    ).otherwise(F.col("station"))
    return F.concat(store_col, F.lit(":"), station)


def _is_station_scope() -> Column:
    return F.col("scope").contains(":")


def _with_valid_bounds(requests: DataFrame) -> DataFrame:
    """Parse the bounds into ``start`` and ``end``, dropping requests whose bounds are unparseable or reversed."""
    bounds = {
        name: parse_time(f"{name}_date", DATE_OR_TIME_PATTERN)
        for name in ("start", "end")
    }
    return requests.withColumns(bounds).where(F.col("start") <= F.col("end"))


def _resolve_ranges(requests: DataFrame, groups: DataFrame) -> DataFrame:
    """Resolve each request to a scope and bounds, dropping those that cannot match anything in a store."""
    valid_requests = _with_valid_bounds(requests).where(
        F.col("backend").isin(RELATIONAL_BACKEND, DOCUMENT_BACKEND)
    )
    scope = F.when(has_station(), _station_scope("backend")).otherwise(F.col("backend"))
    with_groups = salted_join(
        valid_requests, groups, ["station"], ["request_id"], "left"
    )
    return with_groups.select("request_id", scope.alias("scope"), "start", "end").where(
        F.col("scope").isNotNull()
    )


def _get_covered_periods(ranges: DataFrame) -> DataFrame:
    first = _periods_since_epoch("start")
    last = _periods_since_epoch("end")
    cycle_len = _CYCLE_DAYS * _periods_per_day()
    periods = ranges.select(
        "scope",
        F.explode(F.sequence(first, F.least(last, first + cycle_len - 1))).alias(
            "period"
        ),
    )
    return periods.withColumn("period", F.pmod("period", cycle_len)).distinct()


def _period_bucket(ts: str) -> Column:
    return F.pmod(_periods_since_epoch(ts), _CYCLE_DAYS * _periods_per_day())


def _periods_per_day() -> Column:
    """Return 1 for a station scope and 24 for an all-stations scope, whose daily row count grows with the network."""
    return F.when(_is_station_scope(), 1).otherwise(24).cast("long")


def _periods_since_epoch(ts: str) -> Column:
    periods_per_day = _periods_per_day()
    return F.unix_date(F.col(ts).cast("date")) * periods_per_day + F.floor(
        F.hour(ts) * periods_per_day / 24
    )
