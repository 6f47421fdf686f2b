"""End-to-end study pipeline, from raw files and event logs to the before/after table."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.execution import cached, run_concurrently
from hazeline.jobs import deliveries, panel, state
from hazeline.jobs.progress import ProgressTracker
from hazeline.operators import file_audit, log_loading, log_rules
from hazeline.operators.before_after import panel_before_after
from hazeline.operators.dimensions import build_station_dimension
from hazeline.operators.ingest import repartition_by_station
from hazeline.operators.joins import union_all
from hazeline.operators.keys import fingerprint
from hazeline.sources.event_logs import read_log_folder
from hazeline.sources.listing import Listing, list_files
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.station_files import read_delivery
from hazeline.study import DEFAULT_STUDY, Study


def run_study(
    spark: SparkSession,
    raw_dir: str,
    log_dir: str,
    registry: DataFrame,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Audit and ingest the files, load the logs, build and validate every table, and return the before/after table.

    If a city's latest log has errors, its events are excluded. Failed audits and checks are reported but
    do not fail the job. When restarted after an interruption, the job skips its completed steps.
    """
    raw, logs = run_concurrently(
        spark, lambda: list_files(spark, raw_dir), lambda: list_files(spark, log_dir)
    )
    inputs = (
        *(
            listing.files.select("path", "length", "modified_ns")
            for listing in (raw, logs)
        ),
        registry,
    )
    checksum = fingerprint(union_all(map(fingerprint, inputs))).first().checksum
    out = OutputFolder(spark, out_dir)
    out.write_study(study)
    progress = ProgressTracker(out, f"{checksum} {study.to_json()}")

    readings, events, _ = run_concurrently(
        spark,
        lambda: _ingest_raw_files(progress, raw, registry, study),
        lambda: progress.table(
            "stage_events", lambda: _ingest_event_logs(out, logs, study)
        ),
        lambda: progress.step(
            "stations",
            lambda: out.write_table(
                "station_dimension", build_station_dimension(registry)
            ),
        ),
    )

    def run_daily_state_steps() -> None:
        stored = progress.table(
            "daily_state", lambda: state.write_daily_state(out, registry, events, study)
        )
        progress.step(
            "state_checks",
            lambda: state.write_state_reports(out, stored, events, study),
        )

    def run_merged_panel_steps() -> None:
        stored = progress.table(
            "merged_panel",
            lambda: panel.write_merged_panel(out, readings, events, study),
        )
        progress.step(
            "merged_checks",
            lambda: panel.write_merged_panel_reports(
                out, stored, registry, events, study
            ),
        )

    def run_event_study_steps() -> DataFrame:
        stored = progress.table(
            "event_panel", lambda: panel.store_event_panel(out, readings, events, study)
        )
        progress.step(
            "panel_checks",
            lambda: panel.write_event_panel_reports(out, stored, readings, events),
        )
        comparison = panel_before_after(stored, events, study)
        return progress.table(
            "before_after", lambda: out.write_table("before_after", comparison)
        )

    *_, before_after = run_concurrently(
        spark, run_daily_state_steps, run_merged_panel_steps, run_event_study_steps
    )
    progress.finish()
    return before_after


def _ingest_raw_files(
    progress: ProgressTracker, raw: Listing, registry: DataFrame, study: Study
) -> DataFrame:
    """Parse the raw files once and reuse them for the inventory, the audit and the station-day table."""
    out = progress.out
    with cached(read_delivery(out.spark, raw, registry, study)) as files:
        inventory = file_audit.file_inventory(files, study)
        readings, *_ = run_concurrently(
            out.spark,
            lambda: progress.table(
                "station_days",
                lambda: deliveries.write_station_days(
                    out, repartition_by_station(files)
                ),
            ),
            lambda: progress.step(
                "inventory", lambda: out.write_report("file_inventory", inventory)
            ),
            lambda: progress.step(
                "audit",
                lambda: deliveries.write_audit_reports(out, files, registry, study),
            ),
        )
    return readings


def _ingest_event_logs(out: OutputFolder, logs: Listing, study: Study) -> None:
    log_files = read_log_folder(out.spark, logs)
    findings = out.write_report(
        "log_findings", log_rules.validate_logs(log_files, study)
    )
    latest_logs = log_loading.get_latest_logs(log_files)
    events = log_loading.get_verified_events(
        log_loading.get_accepted_logs(latest_logs, findings)
    )
    run_concurrently(
        out.spark,
        lambda: out.write_report(
            "quarantined_logs", log_loading.get_rejection_errors(latest_logs, findings)
        ),
        lambda: out.write_table("stage_events", events),
    )
