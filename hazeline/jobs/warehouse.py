"""Jobs that publish tables for SQL users and for the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline import reports
from hazeline.errors import DataError
from hazeline.execution import checkpoint, run_concurrently
from hazeline.functions.columns import explode_labelled_rows
from hazeline.jobs.deliveries import ingest_station_files
from hazeline.operators import log_loading, log_rules, warehouse
from hazeline.operators.keys import with_match
from hazeline.operators.star_schema import check_referential_integrity, star_schema
from hazeline.sources.event_logs import load_logs
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.tables import Tables
from hazeline.study import DEFAULT_STUDY, Study


def publish_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse from the cities whose latest log has no errors, and register its SQL views.

    Logs are read from `log_dir` if given, otherwise from `log_files` in the data directory. All validation
    runs before anything is written. Readings from unknown stations are excluded.
    """
    tables = Tables(spark, data_dir)
    latest_logs = checkpoint(log_loading.get_latest_logs(load_logs(tables, log_dir)))
    errors = checkpoint(
        log_loading.get_rejection_errors(
            latest_logs, log_rules.validate_logs(latest_logs, tables.study)
        )
    )
    accepted_logs = log_loading.get_accepted_logs(latest_logs, errors)
    profile = checkpoint(
        warehouse.profile_readings(accepted_logs, tables.readings, tables.registry)
    )
    output_tables = warehouse.build_warehouse_tables(
        accepted_logs, profile, tables.readings, tables.registry
    )
    if (
        violation := warehouse.find_constraint_violations(output_tables, profile)
        .orderBy("table", "description")
        .first()
    ):
        raise DataError(
            f"{violation.table} breaks its constraints, first at {violation.description}"
        )

    out = OutputFolder(spark, out_dir, apart_from=data_dir)
    unknown_stations = warehouse.unknown_stations(profile)
    stored, _ = run_concurrently(
        spark,
        lambda: out.write_tables(
            output_tables, partition_by={"station_days": ["file_year"]}
        ),
        lambda: out.write_reports(
            {"refused_cities": errors, "unknown_stations": unknown_stations}
        ),
    )
    out.write_study(tables.study)
    reports.register_views(*stored.values(), tables.study)

    cities = with_match(
        latest_logs.select("city", "version_no"), accepted_logs, ["city"], "published"
    ).fillna(False)
    return cities.join(
        warehouse.count_rows_by_city(*stored.values(), tables.study), "city", "left"
    ).fillna(0)


def run_sql_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Save the SQL reports in `names` (default: all built-in reports) as CSV and return their row counts.

    A name ending in `.sql` is treated as the path to a custom query.
    """
    _, row_counts = save_reports(
        OutputFolder(spark, out_dir), data_dir, names or reports.STANDING_REPORTS
    )
    count_columns = {
        name: [F.lit(n_rows).cast("bigint")] for name, n_rows in row_counts.items()
    }
    return spark.range(1, numPartitions=1).select(
        explode_labelled_rows(["report", "n_rows"], count_columns)
    )


def save_reports(
    out: OutputFolder, data_dir: str, names: Sequence[str]
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Run the reports against a data directory or warehouse, and return the saved reports and their row counts."""
    reports.open_views(out.spark, data_dir)
    return out.write_counted_csvs(
        dict(reports.load_report(out.spark, name) for name in names)
    )


def raw_files_to_reports(
    spark: SparkSession,
    raw_dir: str,
    log_dir: str,
    registry: DataFrame,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest raw files, publish the warehouse, run its reports, and return each city's control totals.

    The steps write to `ingested`, `warehouse` and `reports`, and each reads only the previous step's output. `names`
    can select built-in reports and add custom `.sql` files, whose results are saved but have no control totals.
    """
    out = OutputFolder(spark, out_dir)
    ingest_station_files(spark, raw_dir, registry, out.path("ingested"), study)
    cities = publish_warehouse(
        spark, out.path("ingested"), out.path("warehouse"), log_dir
    )
    saved_reports, _ = save_reports(
        OutputFolder(spark, out.path("reports")),
        out.path("warehouse"),
        names or reports.STANDING_REPORTS,
    )
    published_cities = cities.filter("published").select("city")
    return reports.control_totals(
        saved_reports, published_cities, Tables(spark, out.path("warehouse")).registry
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's fact and dimension tables, and count rows with orphaned foreign keys."""
    tables = Tables(spark, data_dir)
    stage_names = tables.read("stage_names")
    model = star_schema(
        tables.readings, tables.events, tables.registry, stage_names, tables.study
    )
    return check_referential_integrity(OutputFolder(spark, out_dir).write_tables(model))
