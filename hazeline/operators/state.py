"""Derive the stage in effect on each day from a log of stage changes.

A day's stage is set by the city's latest event as of that day, ordered by date and then log position,
that declares the day's season. A stage therefore never carries into the next season, and is 0 off season.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import repartition_for_compute
from hazeline.functions import calendar
from hazeline.functions.columns import explode_labelled_rows, coalesce_zero
from hazeline.measures import MEASURES
from hazeline.operators.joins import join_spans
from hazeline.study import DEFAULT_STUDY, Study

DAY_COUNTERS = ("is_event_day", "days_since_last_change", "days_until_next_change")


def stage_spans(events: DataFrame) -> DataFrame:
    """Split each city's calendar into non-overlapping date spans of constant state.

    Each span has its `stage`, the dates of the `last_change` and `next_change`, and the
    `first_event` of its first day. Days outside all spans have stage 0 and no event. This
    precomputes the as-of join on the log, so that readings need only an equi-join.
    """
    # A stage change applies to the declared season, but the event day is flagged in the season containing its date.
    boundary_rows = explode_labelled_rows(
        ["mark", "season_year", "span_start"],
        {
            "change": ["declared", "effective_date"],
            "opening": ["declared", calendar.season_first_day("declared")],
            "event_day": [calendar.season_year("effective_date"), "effective_date"],
        },
    )
    span_starts = (
        events.withColumn("declared", calendar.parse_season_year("season"))
        .select(
            "city",
            F.struct("row_no", "event_id", "stage_to").alias("entry"),
            boundary_rows,
        )
        .filter("season_year IS NOT NULL OR mark = 'event_day'")
        .groupBy("city", "season_year", "span_start")
        .agg(
            F.expr("max(entry) FILTER (WHERE mark = 'change')").alias("change"),
            F.expr("min(entry) FILTER (WHERE mark = 'event_day')").alias("first_event"),
        )
    )

    season_window = "PARTITION BY city, season_year ORDER BY span_start"
    change_date = "nvl2(change, span_start, NULL)"
    # Off-season dates have no season bounds, so the span covers only the event date.
    season_bounds = {
        "first_day": F.coalesce(calendar.season_first_day("season_year"), "span_start"),
        "last_day": F.coalesce(calendar.season_last_day("season_year"), "span_start"),
    }
    return (
        span_starts.withColumns(season_bounds)
        .selectExpr(
            "*",
            f"least(date_sub(lead(span_start) OVER ({season_window}), 1), last_day) AS span_end",
            f"last(change.stage_to) IGNORE NULLS OVER ({season_window}) AS stage",
            f"max({change_date}) OVER ({season_window}) AS last_change",
            f"lead({change_date}) IGNORE NULLS OVER ({season_window}) AS next_change",
        )
        .filter("first_day <= span_start AND span_start <= span_end")
        .drop("season_year", "change", *season_bounds)
    )


def with_stage(
    rows: DataFrame, events: DataFrame, name: str = "stage", day: str = "obs_date"
) -> DataFrame:
    """Add the stage in effect for each row's city and date."""
    spans = stage_spans(events).selectExpr(
        "city", "span_start", "span_end", "stage AS span_stage"
    )
    rows_with_stage = join_spans(rows, spans, "left", day).withColumn(
        name, coalesce_zero("span_stage")
    )
    return rows_with_stage.drop("span_start", "span_end", "span_stage")


def with_daily_state(
    rows: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add season, stage, event id and the day counters; all are null outside the study."""
    is_event_day = "(first_event IS NOT NULL AND obs_date = span_start)"
    state_cols = {
        "season": calendar.season_label("obs_date"),
        "stage": coalesce_zero("stage"),
        "active_event_id": F.expr(f"if({is_event_day}, first_event.event_id, NULL)"),
        "is_event_day": F.expr(f"int({is_event_day})"),
        "days_since_last_change": F.expr(
            f"coalesce(datediff(obs_date, last_change), if({is_event_day}, 0, NULL))"
        ),
        "days_until_next_change": F.datediff("next_change", "obs_date"),
    }
    in_study = calendar.in_study("obs_date", study)
    return join_spans(rows, stage_spans(events), "left").select(
        *rows.columns,
        *(F.when(in_study, value).alias(name) for name, value in state_cols.items()),
    )


def city_calendar(cities: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build a date spine with one row per distinct city and study day."""
    days = F.explode(calendar.study_days(study))
    return repartition_for_compute(cities.select("city").distinct()).withColumn(
        "obs_date", days
    )


def daily_state(
    cities: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the state of each distinct city on every day of the study."""
    return with_daily_state(city_calendar(cities, study), events, study).select(
        "city", "obs_date", "stage", "season", "active_event_id", *DAY_COUNTERS
    )


def merge_state(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the main analysis table: one row per reading, enriched with its city's state on that date."""
    return with_daily_state(readings, events, study).select(
        "station_id",
        "city",
        "obs_date",
        "file_year",
        *MEASURES,
        "season",
        "stage",
        *DAY_COUNTERS,
        "source_file",
    )


def in_season(rows: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Filter to rows dated within a study season, and add its label as `season`."""
    return rows.filter(calendar.in_study_season("obs_date", study)).withColumn(
        "season", calendar.study_season("obs_date", study)
    )


def in_season_state(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the `active_stage` for each city-day with readings in a study season."""
    city_days = in_season(readings.select("city", "obs_date").distinct(), study)
    return with_stage(city_days, events, "active_stage")
