"""Load typed, verified events from each city's saved logs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.operators.log_rules import (
    DATE_COLUMNS,
    ERROR,
    STAGE_COLUMNS,
    parse_records,
)
from hazeline.sources.event_logs import LOG_COLUMNS, parse_log_records
from hazeline.sources.tables import filter_verified

_IS_PARSEABLE = (
    "effective_day IS NOT NULL AND old_stage IS NOT NULL AND new_stage IS NOT NULL"
)


def get_latest_logs(logs: DataFrame) -> DataFrame:
    """Return each city's latest log version, even if it has errors; never fall back to an older one."""
    # Spark keeps only each city's top row per map task before this window's shuffle.
    version_window = Window.partitionBy("city").orderBy(
        F.desc("version_no"), F.desc("log_id")
    )
    return (
        logs.withColumn("place", F.row_number().over(version_window))
        .filter("place = 1")
        .drop("place")
    )


def get_verified_events(log_files: DataFrame) -> DataFrame:
    """Return verified records with a parseable date and stages, trimmed and typed, with blanks as null."""
    column_exprs = (
        {name: f"nullif({name}, '')" for name in LOG_COLUMNS}
        | DATE_COLUMNS
        | STAGE_COLUMNS
    )
    records = filter_verified(parse_records(parse_log_records(log_files))).filter(
        _IS_PARSEABLE
    )
    return records.selectExpr(
        "city", "row_no", *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def unreadable_events(log_files: DataFrame) -> DataFrame:
    """Return the verified records that `get_verified_events` drops for an unparseable date or stage."""
    records = filter_verified(parse_records(parse_log_records(log_files))).filter(
        f"NOT ({_IS_PARSEABLE})"
    )
    return records.select(
        "city",
        "log_id",
        "row_no",
        "event_id",
        "effective_date",
        "stage_from",
        "stage_to",
    )


def get_accepted_logs(logs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the logs with no ERROR in `findings`."""
    return logs.join(_filter_errors(findings), "log_id", "left_anti")


def get_rejection_errors(logs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the errors that caused logs to be rejected, with each log's city and version."""
    return logs.select("log_id", "city", "version_no").join(
        _filter_errors(findings), "log_id"
    )


def _filter_errors(findings: DataFrame) -> DataFrame:
    return findings.filter(f"severity = '{ERROR}'")
