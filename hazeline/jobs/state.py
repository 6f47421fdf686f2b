"""Jobs that build and validate the daily state table, which holds each city's stage per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.operators import integrity, profiling
from hazeline.operators.state import daily_state
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.tables import Tables
from hazeline.study import Study


def build_daily_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stage of every registered city for each day of the study period."""
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    state = write_daily_state(out, tables.registry, tables.events, tables.study)
    out.write_report("state_overview", profiling.overview(state))
    return state


def validate_daily_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily state of every city with an event log, then validate the stored table against the logs."""
    tables = Tables(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    state = write_daily_state(out, tables.entries, tables.events, tables.study)
    return write_state_reports(out, state, tables.events, tables.study)


def write_daily_state(
    out: OutputFolder, cities: DataFrame, events: DataFrame, study: Study
) -> DataFrame:
    """Write `daily_state`, repartitioned by city and sorted by city and date within each partition."""
    state = (
        daily_state(cities, events, study)
        .repartition("city")
        .sortWithinPartitions("city", "obs_date")
    )
    return out.write_table("daily_state", state)


def write_state_reports(
    out: OutputFolder, state: DataFrame, events: DataFrame, study: Study
) -> DataFrame:
    """Write all validation reports and return the event check results. `state` must be read from Parquet."""
    state_with_position = state.withColumn(
        "position", F.struct("_metadata.file_name", "_metadata.row_index")
    )
    event_checks, calendar_checks, _ = out.write_csvs(
        {
            "state_event_checks": integrity.check_state_against_events(
                state, events, study
            ),
            "state_calendar_checks": integrity.check_state_calendar(
                state_with_position, "position", study
            ),
            "state_overview": profiling.overview(state),
        }
    ).values()
    out.write_verdicts("daily_state", integrity.verdicts(event_checks, calendar_checks))
    return event_checks
