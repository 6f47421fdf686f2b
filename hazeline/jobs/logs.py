"""Jobs that validate, diff and load the manually maintained event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.execution import checkpoint, run_concurrently
from hazeline.operators import log_loading, log_rules, revisions
from hazeline.operators.joins import union_all
from hazeline.sources.event_logs import (
    parse_log_records,
    read_log_file,
    read_log_folder,
    load_logs,
    split_logs,
)
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.tables import Tables
from hazeline.study import DEFAULT_STUDY, Study


def scan_event_logs(
    spark: SparkSession, log_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the raw records from every log in a directory and report invalid headers."""
    log_files = read_log_folder(spark, log_dir)
    invalid_headers = (
        split_logs(log_files)
        .filter("NOT header_ok")
        .select("log_id", "city", "version_no", "header")
    )
    OutputFolder(spark, out_dir).write_report("wrong_headers", invalid_headers)
    return parse_log_records(log_files).drop("city")


def validate_event_logs(
    spark: SparkSession,
    log_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Validate every log in a directory, writing the findings and a pass/fail result per log."""
    log_files = read_log_folder(spark, log_dir)
    out = OutputFolder(spark, out_dir)
    findings = out.write_report(
        "log_findings", log_rules.validate_logs(log_files, study)
    )
    return out.write_verdicts(
        "event_logs", log_rules.summarise_validation(log_files, findings)
    )


def review_log_revisions(
    spark: SparkSession,
    log_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Validate every saved version of each city's log and diff it against the previous valid version.

    Writes the validation findings and, for each valid log, the failed checks on its rebuilt state, the added,
    removed or modified events, and the days whose stage changed. A city's first valid log is diffed against an
    empty log.
    """
    return _write_revision_reports(
        OutputFolder(spark, out_dir), read_log_folder(spark, log_dir), study
    )


def check_log_file(
    spark: SparkSession,
    log_path: str,
    base_path: str | None = None,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Validate a single log with any file name, optionally diffing it against an earlier version.

    Writes the same reports as `review_log_revisions`, with the base file as log 1 and the reviewed file as log 2.
    An error in either file fails the check.
    """
    paths_by_id = {1: base_path, 2: log_path}
    logs = union_all(
        read_log_file(spark, path, log_id)
        for log_id, path in paths_by_id.items()
        if path is not None
    )
    summary = _write_revision_reports(
        OutputFolder(spark, out_dir), checkpoint(logs), study
    )
    path = F.when(F.col("log_id") == 2, str(log_path)).otherwise(str(base_path))
    return summary.select(path.alias("path"), "*").drop("city", "version_no")


def load_verified_events(
    spark: SparkSession,
    data_dir: str | None = None,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Parse the verified records in each city's latest log into typed events, and report unparseable records.

    Reads logs from `log_dir` if provided, otherwise from the `log_files` table in `data_dir`.
    """
    if data_dir is None and log_dir is None:
        raise FileNotFoundError("name a data folder or a folder of logs")
    latest_logs = checkpoint(
        log_loading.get_latest_logs(
            load_logs(Tables(spark, data_dir or log_dir), log_dir)
        )
    )
    out = OutputFolder(spark, out_dir)
    events, _ = run_concurrently(
        spark,
        lambda: out.write_table(
            "stage_events", log_loading.get_verified_events(latest_logs)
        ),
        lambda: out.write_report(
            "unreadable_events", log_loading.unreadable_events(latest_logs)
        ),
    )
    return events.drop("verified")


def _write_revision_reports(
    out: OutputFolder, log_files: DataFrame, study: Study
) -> DataFrame:
    findings = out.write_report(
        "log_findings", log_rules.validate_logs(log_files, study)
    )
    valid_logs = log_loading.get_accepted_logs(log_files, findings)
    verdicts, base_versions, events = run_concurrently(
        out.spark,
        lambda: out.write_verdicts(
            "event_logs", log_rules.summarise_validation(log_files, findings)
        ),
        lambda: checkpoint(revisions.with_base_versions(valid_logs)),
        lambda: out.write_table("log_events", revisions.events_by_log(valid_logs)),
    )
    stages = out.write_table(
        "log_stages", revisions.stages_by_log(base_versions, events, study)
    )
    reports = out.write_reports(
        {
            "failed_state_checks": revisions.failed_state_checks(stages, events, study),
            "changed_events": revisions.changed_events(events, base_versions),
            "changed_days": revisions.changed_days(stages, base_versions),
        }
    )
    return out.write_report(
        "log_revisions",
        revisions.revision_summary(verdicts, base_versions, events, stages, reports),
    )
