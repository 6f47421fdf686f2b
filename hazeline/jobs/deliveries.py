"""Jobs that ingest and audit a directory of raw station-year files."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.errors import DataError
from hazeline.execution import cached, run_concurrently
from hazeline.operators import file_audit, ingest
from hazeline.operators.dimensions import build_station_dimension
from hazeline.operators.keys import blocks_with_repeats, day_blocks
from hazeline.operators.missingness import worst_missingness
from hazeline.sources.folders import read_folder
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.station_files import (
    name_files,
    parse_files,
    read_delivery,
    split_files,
    with_station,
)
from hazeline.study import DEFAULT_STUDY, Study


def ingest_station_files(
    spark: SparkSession,
    raw_dir: str,
    registry: DataFrame,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Ingest raw files into the station-day table, quarantining invalid files and rows with rejection reasons."""
    files = with_station(name_files(read_folder(spark, raw_dir), study), registry)
    out = OutputFolder(spark, out_dir)
    out.write_study(study)
    station_days, _ = run_concurrently(
        spark,
        lambda: write_station_days(
            out, parse_files(ingest.repartition_by_station(files))
        ),
        lambda: out.write_table("station_dimension", build_station_dimension(registry)),
    )
    return station_days


def write_station_days(out: OutputFolder, files: DataFrame) -> DataFrame:
    """Check key uniqueness, then write `station_days` sorted by key and the file and row quarantine reports."""
    with cached(ingest.validate_rows(files)) as validated_rows:
        station_days = ingest.station_days(validated_rows)
        if blocks_with_repeats(day_blocks(station_days)).take(1):
            raise DataError("a station-day stands on several accepted rows")
        saved_station_days, *_ = run_concurrently(
            out.spark,
            lambda: out.write_table("station_days", station_days),
            lambda: out.write_report(
                "quarantined_files", ingest.get_quarantined_files(validated_rows)
            ),
            lambda: out.write_report(
                "quarantined_rows", ingest.get_quarantined_rows(validated_rows)
            ),
        )
    return saved_station_days


def inventory_station_files(
    spark: SparkSession,
    raw_dir: str,
    registry: DataFrame,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """List the delivered files and report unresolved file names, schema drift and missing station-years."""
    with cached(
        file_audit.structure_only(read_delivery(spark, raw_dir, registry, study))
    ) as files:
        reports = {
            "file_inventory": file_audit.file_inventory(files, study),
            "unresolved_files": file_audit.unresolved_files(files),
            "schema_signatures": file_audit.schema_drift(
                file_audit.resolved_files(files)
            ),
            "missing_station_years": file_audit.missing_station_years(
                files, registry, study
            ),
        }
        return OutputFolder(spark, out_dir).write_reports(reports)["file_inventory"]


def audit_station_files(
    spark: SparkSession,
    raw_dir: str,
    registry: DataFrame,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Profile every measure in every file and summarise each city's delivery."""
    with cached(read_delivery(spark, raw_dir, registry, study)) as files:
        return write_audit_reports(
            OutputFolder(spark, out_dir), files, registry, study
        ).drop("city")


def write_audit_reports(
    out: OutputFolder, files: DataFrame, registry: DataFrame, study: Study
) -> DataFrame:
    """Write the per-file audit reports and their summaries, and return the measure profile."""
    profile, flags, structural_audit = out.write_reports(
        {
            "measure_profile": file_audit.measure_profile(files),
            "plausibility_flags": file_audit.plausibility_flags(files),
            "structural_audit": file_audit.structural_audit(files, study),
        }
    ).values()
    gate_results = file_audit.quality_gate(structural_audit, registry, study)
    out.write_reports(
        {
            "summary/gate_verdicts": file_audit.audit_summary(
                gate_results, flags, registry
            ),
            "summary/worst_missingness": worst_missingness(profile),
            "summary/failing_files": structural_audit.filter("NOT structural_ok"),
        }
    )
    return profile


def quality_gate(
    spark: SparkSession,
    raw_dir: str,
    registry: DataFrame,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the data quality gate on each city's delivery. Failures are returned as rows rather than raised."""
    audit = file_audit.structural_audit(
        read_delivery(spark, raw_dir, registry, study), study
    )
    saved_audit = OutputFolder(spark, out_dir).write_report("structural_audit", audit)
    return file_audit.quality_gate(saved_audit, registry, study)


def plausibility_flags(
    spark: SparkSession, raw_dir: str, registry: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the files and measures with values outside the physically plausible range."""
    return file_audit.plausibility_flags(read_delivery(spark, raw_dir, registry, study))


def schema_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the distinct file headers in a directory. More than one indicates schema drift."""
    return file_audit.schema_drift(split_files(name_files(read_folder(spark, raw_dir))))
