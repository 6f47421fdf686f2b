"""Event study of air quality and weather in the days around each stage change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import before_after as comparisons
from hazeline.operators import event_profiles as profiles
from hazeline.operators import magnitudes, sensitivity, windows
from hazeline.sources.tables import Tables


def event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading within 30 days of an event, with its day offset from that event."""
    tables = Tables(spark, data_dir)
    return windows.event_windows(tables.readings, tables.events)


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PM2.5 change from the week before an event to the week after."""
    tables = Tables(spark, data_dir)
    return comparisons.before_after(tables.readings, tables.events)


def before_after_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the citywide PM2.5 change from the week before an event to the week after."""
    tables = Tables(spark, data_dir)
    return comparisons.before_after_pooled(tables.readings, tables.events)


def before_after_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in mean and median of both pollutants, treating the event day as post-event."""
    tables = Tables(spark, data_dir)
    return comparisons.before_after_inclusive(tables.readings, tables.events)


def direction_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement in the direction of change across stations per event, and across events per station."""
    return comparisons.direction_consistency(before_after(spark, data_dir))


def before_after_by_width(
    spark: SparkSession, data_dir: str, widths: Sequence[int] = sensitivity.SWEEP_WIDTHS
) -> DataFrame:
    """Compute the change per event, station and window width, and identify sign flips."""
    tables = Tables(spark, data_dir)
    return magnitudes.changes_by_width(tables.readings, tables.events, widths).drop(
        "season"
    )


def magnitude_consistency(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = magnitudes.CONSISTENCY_WIDTHS,
) -> DataFrame:
    """Compare change magnitudes across events, stations and seasons, treating overlapping events separately."""
    tables = Tables(spark, data_dir)
    return magnitudes.magnitude_consistency(
        magnitudes.changes_by_width(tables.readings, tables.events, widths)
    )


def event_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily citywide PM2.5 for the 14 days before and after each event."""
    tables = Tables(spark, data_dir)
    return profiles.event_trajectory(tables.readings, tables.events)


def event_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily pollutant and weather profiles for the 7 days before and after each event."""
    tables = Tables(spark, data_dir)
    return profiles.event_profiles(tables.readings, tables.events)


def event_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure missing data in each event window."""
    tables = Tables(spark, data_dir)
    return profiles.event_missingness(tables.readings, tables.events)


def event_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each city's events on a common axis for comparison."""
    tables = Tables(spark, data_dir)
    return profiles.event_matrix(tables.readings, tables.events)


def pooled_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of both pollutants by relative day, pooled over each city's events."""
    tables = Tables(spark, data_dir)
    return profiles.pooled_profile(tables.readings, tables.events)


def covariate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average weather covariates and PM2.5 by relative day, pooled over each city's events."""
    tables = Tables(spark, data_dir)
    return profiles.covariate_profile(tables.readings, tables.events)


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both pollutants before, on and after the event day, pooled over each city's events."""
    tables = Tables(spark, data_dir)
    return profiles.period_stats(tables.readings, tables.events)


def period_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather box plot statistics before, on and after the event day, pooled over each city's events."""
    tables = Tables(spark, data_dir)
    return profiles.period_box_stats(tables.readings, tables.events)


def window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre- and post-event PM2.5 and weather for windows of 5, 7 and 10 days on each side."""
    tables = Tables(spark, data_dir)
    return sensitivity.window_sensitivity(tables.readings, tables.events)


def profile_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean event profile by relative day for windows of 5, 7 and 10 days on each side."""
    tables = Tables(spark, data_dir)
    return sensitivity.profile_by_width(tables.readings, tables.events)


def isolated_event_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pre- and post-event PM2.5 at window widths 3 to 14, with and without overlapping events."""
    tables = Tables(spark, data_dir)
    return sensitivity.isolated_event_sensitivity(tables.readings, tables.events)
