"""Jobs that build, profile and validate the analysis tables."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.errors import DataError
from hazeline.execution import cached, run_concurrently
from hazeline.functions.calendar import month_start
from hazeline.operators import dimensions, event_profiles, integrity, profiling
from hazeline.operators.keys import fingerprint, repeated_station_days
from hazeline.operators.state import merge_state
from hazeline.operators.windows import event_panel
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.tables import READING_KEY, Tables
from hazeline.study import Study


def station_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the station dimension: the registry with typed flag and coordinate columns."""
    dimension = dimensions.build_station_dimension(Tables(spark, data_dir).registry)
    return OutputFolder(spark, out_dir).write_table("station_dimension", dimension)


def merge_daily_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each reading with the stage in effect on its observation date and write the result."""
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    inputs = tables.readings, tables.events, tables.study
    merged, _ = run_concurrently(
        spark,
        lambda: write_merged_panel(out, *inputs),
        lambda: out.write_report("merged_overview", profiling.merged_overview(*inputs)),
    )
    return merged


def write_merged_panel(
    out: OutputFolder, readings: DataFrame, events: DataFrame, study: Study
) -> DataFrame:
    """Write `merged_panel` partitioned by `month`, rebalancing to avoid small or oversized files."""
    merged = merge_state(readings, events, study).withColumn(
        "month", month_start("obs_date")
    )
    return out.write_table(
        "merged_panel", merged.hint("rebalance", "month"), partition_by=["month"]
    ).drop("month")


def validate_merged_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that merging the daily state neither drops nor duplicates rows, and that every row has a stage."""
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    merged = merge_state(tables.readings, tables.events, tables.study)
    with cached(
        merged.select("city", *READING_KEY, "season", "stage", "is_event_day")
    ) as cached_panel:
        return write_merged_panel_reports(
            out, cached_panel, tables.registry, tables.events, tables.study
        )


def write_merged_panel_reports(
    out: OutputFolder,
    merged_panel: DataFrame,
    registry: DataFrame,
    events: DataFrame,
    study: Study,
) -> DataFrame:
    """Write the validation and overview reports for a merged panel, and return the check results."""
    checks, _ = out.write_csvs(
        {
            "merged_checks": integrity.check_merged(
                merged_panel, registry, events, study
            ),
            "merged_overview": profiling.merged_overview(merged_panel, events, study),
        }
    ).values()
    out.write_verdicts("merged_panel", integrity.verdicts(checks))
    return checks


def panel_invariants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count violations of the invariants that every analysis assumes: a balanced panel of registered stations."""
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    readings = tables.readings
    events = tables.events
    study = tables.study
    merged = merge_state(readings, events, study)
    panel_checks, state_checks = out.write_csvs(
        {
            "panel_invariants": integrity.panel_invariants(
                readings, tables.registry, events, study
            ),
            "state_invariants": integrity.check_state_invariants(merged, events, study),
        }
    ).values()
    out.write_verdicts("invariants", integrity.verdicts(panel_checks, state_checks))
    return panel_checks


def profile_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each city's readings: size, missing and anomalous values, labels and a row preview."""
    tables = Tables(spark, data_dir)
    OutputFolder(spark, out_dir).write_reports(
        {
            "repeated_station_days": repeated_station_days(tables.readings),
            "labels": profiling.panel_labels(
                tables.readings, tables.events, tables.study
            ),
            "first_rows": profiling.preview(tables.readings),
        }
    )
    return profiling.profile_panel(tables.readings, tables.events, tables.study)


def build_event_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per event, station and day within a week of the event. Failed checks do not fail the job."""
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    panel = store_event_panel(out, tables.readings, tables.events, tables.study)
    write_event_panel_reports(out, panel, tables.readings, tables.events)
    return panel


def store_event_panel(
    out: OutputFolder, readings: DataFrame, events: DataFrame, study: Study
) -> DataFrame:
    """Write `event_panel` sorted by key."""
    panel = event_panel(readings, events, study)
    return out.write_table(
        "event_panel", panel.orderBy("event_id", "station_id", "rel_day")
    )


def validate_event_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check that a stored panel has exactly one row per verified event, station in its city and relative day.

    Reads `stored_panel` from the data directory, or the `event_panel` that a job wrote there.
    """
    tables = Tables(spark, data_dir)
    return write_event_panel_reports(
        OutputFolder(spark, out_dir),
        tables.read("stored_panel"),
        tables.readings,
        tables.events,
    )


def write_event_panel_reports(
    out: OutputFolder, panel: DataFrame, readings: DataFrame, events: DataFrame
) -> DataFrame:
    """Write the validation report and missing PM2.5 count for a dense panel, and return the check results."""
    checks, _ = out.write_csvs(
        {
            "event_panel_checks": integrity.check_event_panel(panel, readings, events),
            "cells_without_pm25": integrity.count_missing_pm25_cells(panel),
        }
    ).values()
    out.write_verdicts("event_panel", integrity.verdicts(checks))
    return checks


def weather_period_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the weather before, during and after each city's events, and write the box plot statistics."""
    tables = Tables(spark, data_dir)
    summary, box_plot_stats = event_profiles.weather_by_period(
        tables.readings, tables.events
    )
    OutputFolder(spark, out_dir).write_report("weather_box_plots", box_plot_stats)
    return summary


def export_station_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the readings as CSV, verify the round trip by fingerprint, and return a summary of the export."""
    readings = Tables(spark, data_dir).readings
    out = OutputFolder(spark, out_dir, apart_from=data_dir)
    exported = out.write_csv("station_days.csv", readings)
    if fingerprint(readings).unionByName(fingerprint(exported)).distinct().count() != 1:
        raise DataError("the export does not read back as the stored table")
    return profiling.source_file_summary(exported)
