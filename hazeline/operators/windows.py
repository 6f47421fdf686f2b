"""Align readings by their day offset from a stage change.

Sparse windows contain only the days that have a row. The dense panel has a row for every event,
station and offset. In both, a reading near several events appears once per event.
"""

from heapq import nlargest
from itertools import chain, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.execution import repartition_for_compute
from hazeline.functions import calendar
from hazeline.measures import MEASURES
from hazeline.operators.joins import expand_to_stations, join_spans
from hazeline.operators.state import with_stage
from hazeline.operators.totals import distinct_stations
from hazeline.study import DEFAULT_STUDY, Study

# Days on each side of an event, for the comparisons and the ad hoc query view respectively.
HALF_WIDTH = 7
VIEW_HALF_WIDTH = 30

MAX_DATE_RANGES = 16


def filter_to_window_ranges(
    df: DataFrame, events: DataFrame, half_width: int
) -> DataFrame:
    """Filter to a few date ranges that cover every event window, enabling predicate pushdown."""
    # Safe to collect: the number of distinct dates is bounded by the calendar, regardless of the event count.
    event_days = sorted(
        events.agg(F.collect_set(F.unix_date("effective_date"))).first()[0]
    )
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(event_days)
        if next_day - prev_day > 2 * half_width + 1
    ]
    largest_gaps = sorted(
        nlargest(MAX_DATE_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*event_days[:1], *chain.from_iterable(largest_gaps), *event_days[-1:]]
    template = (
        "(obs_date >= date_from_unix_date({}) AND obs_date <= date_from_unix_date({}))"
    )
    predicates = (
        template.format(start - half_width, end + half_width)
        for start, end in zip(bounds[::2], bounds[1::2])
    )
    return df.filter(" OR ".join(predicates) or "false")


def join_nearby_events(df: DataFrame, events: DataFrame, half_width: int) -> DataFrame:
    """Range-join rows to their city's events at most `half_width` days away, and add `rel_day`."""
    spans = events.selectExpr(
        "*",
        f"date_sub(effective_date, {half_width}) AS span_start",
        f"date_add(effective_date, {half_width}) AS span_end",
    )
    # Scale the block size with the window width so that no event is replicated more than five times.
    block_days = max(7, half_width // 2 + 1)
    joined = join_spans(
        filter_to_window_ranges(df, events, half_width), spans, block_days=block_days
    )
    rel_day = F.datediff("obs_date", "effective_date")
    return joined.drop("span_start", "span_end").withColumn("rel_day", rel_day)


def explode_window_days(events: DataFrame, half_width: int) -> DataFrame:
    """Explode each event into one row per day of its window, adding `rel_day` and `obs_date`."""
    offsets = events.selectExpr(
        "*", f"explode(sequence(-{half_width}, {half_width})) AS rel_day"
    )
    return offsets.withColumn("obs_date", F.date_add("effective_date", "rel_day"))


def get_event_dates(events: DataFrame) -> DataFrame:
    """Return each city's distinct effective dates, with `n_events` and the previous and next dates.

    Events on the same day share a window, so pooled statistics weight each date by `n_events`.
    """
    city_window = Window.partitionBy("city").orderBy("effective_date")
    return (
        events.groupBy("city", "effective_date")
        .agg(F.count("*").alias("n_events"))
        .withColumns(
            {
                "previous_date": F.lag("effective_date").over(city_window),
                "next_date": F.lead("effective_date").over(city_window),
            }
        )
    )


def with_event_proximity(
    df: DataFrame, events: DataFrame, buffer_days: int
) -> DataFrame:
    """Flag rows as `on_event_day`, or as `event_free` if more than `buffer_days` days from every event."""
    # Trim adjacent spans so that they don't overlap and duplicate rows in the join.
    spans = get_event_dates(events).selectExpr(
        "city",
        "effective_date",
        f"""if(datediff(effective_date, previous_date) <= {2 * buffer_days},
               least(date_add(previous_date, {buffer_days + 1}), effective_date),
               date_sub(effective_date, {buffer_days})) AS span_start""",
        f"least(date_add(effective_date, {buffer_days}), date_sub(next_date, 1)) AS span_end",
    )
    return join_spans(df, spans, "left").selectExpr(
        *df.columns,
        "obs_date <=> effective_date AS on_event_day",
        "effective_date IS NULL AS event_free",
    )


def event_windows(
    readings: DataFrame, events: DataFrame, half_width: int = VIEW_HALF_WIDTH
) -> DataFrame:
    """Build sparse windows: one row per event and in-window reading from its city, regardless of season."""
    event_details = events.select(
        "city",
        "event_id",
        "season",
        "effective_date",
        "stage_from",
        "stage_to",
        "event_direction",
    )
    observations = readings.select("city", "station_id", "obs_date", *MEASURES)
    return join_nearby_events(observations, event_details, half_width).select(
        *event_details.columns,
        "station_id",
        "obs_date",
        "rel_day",
        calendar.period_label("rel_day", calendar.WINDOW_PERIODS).alias("period"),
        *MEASURES,
    )


def event_panel(
    readings: DataFrame,
    events: DataFrame,
    study: Study = DEFAULT_STUDY,
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Build the dense event panel. Measures and stage are null where a station has no reading."""
    window_days = explode_window_days(
        events.select("city", "event_id", "effective_date"), half_width
    )
    spine = expand_to_stations(
        repartition_for_compute(with_stage(window_days, events), "event_id", "rel_day"),
        distinct_stations(readings),
    )
    observations = filter_to_window_ranges(readings, events, half_width).selectExpr(
        "city", "station_id", "obs_date", *MEASURES, "true AS found"
    )
    has_state = F.col("found") & calendar.in_study("obs_date", study)
    return spine.join(
        observations.hint("merge"), ["station_id", "city", "obs_date"], "left"
    ).select(
        "city",
        "event_id",
        "effective_date",
        "rel_day",
        F.col("obs_date").alias("calendar_date"),
        "station_id",
        *MEASURES,
        F.when(has_state, F.col("stage")).alias("stage"),
        F.expr("rel_day < 0").alias("is_before_event"),
        F.expr("rel_day = 0").alias("is_event_day"),
        F.expr("rel_day > 0").alias("is_after_event"),
    )
