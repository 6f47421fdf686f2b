"""Data quality checks for the completeness and validity of the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import missingness, profiling
from hazeline.sources.tables import Tables


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's data type, nulls and distinct label count."""
    return profiling.column_profile(Tables(spark, data_dir).readings)


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count physically impossible readings by validation rule."""
    return profiling.rule_violations(Tables(spark, data_dir).readings)


def panel_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations, event dates, years, seasons and stages in each city's panel."""
    tables = Tables(spark, data_dir)
    return profiling.panel_labels(tables.readings, tables.events, tables.study)


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's first five readings, ordered by station and date."""
    return profiling.preview(Tables(spark, data_dir).readings)


def station_year_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each measure per station-year."""
    return missingness.station_year_missingness(Tables(spark, data_dir).readings)


def missingness_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's nulls by station and by year to show where they are concentrated."""
    return missingness.missingness_by_group(Tables(spark, data_dir).readings)


def worst_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five station-years with the highest null rates, for PM2.5 and for weather."""
    null_pct_df = missingness.null_percentages(
        Tables(spark, data_dir).readings, ["city", "station_id", "file_year"]
    )
    return missingness.worst_missingness(null_pct_df)


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PM2.5 coverage by station and month to show which monthly means are reliable."""
    return missingness.coverage_matrix(Tables(spark, data_dir).readings)


def monthly_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each city's monthly row count against the expected count (stations times days)."""
    return missingness.check_monthly_row_counts(Tables(spark, data_dir).readings)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the study dates for which a station has no row."""
    tables = Tables(spark, data_dir)
    return missingness.calendar_gaps(tables.readings, tables.study)


def outage_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows where every measure is null, and flag citywide outages."""
    return missingness.outage_days(Tables(spark, data_dir).readings)
