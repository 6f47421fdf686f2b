"""Data quality checks on the raw files archived in the `station_files` and `log_files` tables."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import file_audit, log_rules
from hazeline.sources.event_logs import parse_log_records
from hazeline.sources.station_files import name_files, parse_files, with_station
from hazeline.sources.tables import Tables


def missing_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing station-year files for cities that have delivered data."""
    tables = Tables(spark, data_dir)
    files = with_station(
        name_files(tables.read("station_files"), tables.study), tables.registry
    )
    return file_audit.missing_station_years(files, tables.registry, tables.study)


def structural_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each station file has all six measures and exactly one row per day of its year."""
    tables = Tables(spark, data_dir)
    files = with_station(
        name_files(tables.read("station_files"), tables.study), tables.registry
    )
    return file_audit.structural_audit(parse_files(files), tables.study)


def log_field_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank, malformed and unverified fields in all stored logs."""
    tables = Tables(spark, data_dir)
    records = parse_log_records(tables.read("log_files"))
    return log_rules.validate_records(records, log_rules.field_rules(tables.study))


def log_transition_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage transitions that are no-ops, skip stages or contradict the record's text fields."""
    records = parse_log_records(Tables(spark, data_dir).read("log_files"))
    return log_rules.validate_records(records, log_rules.transition_rules()).drop(
        "field"
    )


def log_file_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logs with an invalid header, no records, duplicate ids or out-of-order dates."""
    return log_rules.validate_files(Tables(spark, data_dir).read("log_files"))
