"""Alert stage timelines, and air quality and weather statistics by stage."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import stage_log, stages, state
from hazeline.sources.tables import Tables


def in_season_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active stage for each in-season day on which a city has readings."""
    tables = Tables(spark, data_dir)
    return state.in_season_state(tables.readings, tables.events, tables.study)


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pollutant and weather means by city and stage."""
    tables = Tables(spark, data_dir)
    return stages.stage_summary(tables.readings, tables.events, tables.study)


def station_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM2.5 by station and stage."""
    tables = Tables(spark, data_dir)
    return stages.station_by_stage(tables.readings, tables.events, tables.study)


def weather_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weather by stage to assess how much it confounds comparisons between stages."""
    tables = Tables(spark, data_dir)
    return stages.weather_by_stage(tables.readings, tables.events, tables.study)


def reporting_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active stage and the number of stations reporting PM2.5 for each in-season day."""
    tables = Tables(spark, data_dir)
    return stages.reporting_by_day(tables.readings, tables.events, tables.study)


def stage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days and readings by city and stage."""
    tables = Tables(spark, data_dir)
    return stages.stage_exposure(
        tables.readings, tables.events, tables.read("stage_names"), tables.study
    )


def stage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration in days from each stage change to the next."""
    tables = Tables(spark, data_dir)
    return stage_log.stage_spells(tables.events, tables.study)


def event_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable heading for each stage change."""
    tables = Tables(spark, data_dir)
    return stage_log.event_cards(tables.events, tables.read("stage_names"))


def stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labeled step chart data for each city that has an event log."""
    tables = Tables(spark, data_dir)
    return stage_log.stage_timeline(tables.entries, tables.events, tables.study)


def overlapping_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stage changes that are too close to another to be analyzed independently."""
    return stage_log.overlapping_events(Tables(spark, data_dir).events)
