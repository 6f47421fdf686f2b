"""Temporary views over stations, readings and verified events."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.calendar import study_season
from hazeline.functions.numbers import rounded_sql
from hazeline.operators import dimensions, state, windows
from hazeline.operators.stage_log import season_end
from hazeline.sources.tables import Tables
from hazeline.study import DEFAULT_STUDY, Study

_ROUNDING_FUNCTION_SQL = f"""
    CREATE OR REPLACE TEMPORARY FUNCTION rounded(x DOUBLE, decimals INT) RETURNS DOUBLE
    RETURN {rounded_sql("x", "decimals")}"""


def register_views(
    stations: DataFrame,
    readings: DataFrame,
    events: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> None:
    """Register the three tables, their derived views and the `rounded(x, decimals)` SQL UDF in their session."""
    views = {
        "station_dimension": stations,
        "readings": readings.withColumn("season", study_season("obs_date", study)),
        "verified_events": events.withColumn("season_end", season_end(study)),
        "calendar": dimensions.build_reading_calendar(readings, study),
        "season_readings": state.in_season(readings, study),
        "season_state": state.in_season_state(readings, events, study),
        "staged_readings": state.with_stage(
            state.in_season(readings, study), events, "active_stage"
        ),
        "enriched_readings": dimensions.enriched_panel(
            readings, stations, events, study
        ),
        "event_windows": windows.event_windows(readings, events),
        "fortnight_windows": windows.event_windows(readings, events, 14),
        "week_windows": windows.event_windows(readings, events, 7),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    readings.sparkSession.sql(_ROUNDING_FUNCTION_SQL)


def open_views(spark: SparkSession, data_dir: str) -> None:
    """Register the views over a data folder or a published warehouse."""
    tables = Tables(spark, data_dir)
    register_views(
        dimensions.build_station_dimension(tables.registry),
        tables.readings,
        tables.events,
        tables.study,
    )
