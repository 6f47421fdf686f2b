"""Streaming ingestion of raw station files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.execution import cached, run_concurrently
from hazeline.functions import calendar
from hazeline.measures import PM25
from hazeline.operators.file_audit import (
    UNRESOLVED_REASON,
    resolved_files,
    unresolved_files,
)
from hazeline.operators.totals import mean_from_totals, totals
from hazeline.sources.folders import read_skipped_files, read_folder_stream
from hazeline.sources.keyed_table import KeyedTable
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.station_files import (
    name_files,
    parse_files,
    typed_rows,
    with_station,
)
from hazeline.streaming.runner import AVAILABLE_NOW, TriggerConfig, for_each_batch, run
from hazeline.study import DEFAULT_STUDY, Study

_STATION_MONTH_KEY = ["station_id", "month"]
# Reserved batch ID for quarantined empty and hidden files. Each directory scan overwrites this batch.
_SKIPPED_FILES_BATCH_ID = -1
_SUM_COLUMNS = ["n_rows", "pm25_n", "pm25_sum"]
_MONTHLY_SCHEMA = (
    "station_id string, month date, n_rows bigint, pm25_n bigint, pm25_sum double"
)


def stream_station_files(
    spark: SparkSession,
    raw_dir: str,
    registry: DataFrame,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Append typed rows from each new file and maintain monthly PM2.5 coverage per station.

    Files with no matching station and rows without a date are quarantined. Repeated dates are not deduplicated.
    Empty and hidden files do not trigger a micro-batch, so they are quarantined at startup and, with a
    processing-time trigger, after each batch.
    """
    output = OutputFolder(spark, out_dir)
    coverage_table = KeyedTable(
        output.root / "monthly_coverage",
        StructType.fromDDL(_MONTHLY_SCHEMA),
        _STATION_MONTH_KEY,
    )

    def append_and_update_coverage(dated_df: DataFrame, batch_id: int) -> None:
        written_df = output.append_batch("station_rows", dated_df, batch_id)
        month = calendar.month_start("obs_date").alias("month")
        batch_totals_df = totals(written_df, ["station_id", month], [PM25]).select(
            *_STATION_MONTH_KEY, *_SUM_COLUMNS
        )
        existing_totals_df = coverage_table.read(
            before=batch_id, matching=batch_totals_df.select(*_STATION_MONTH_KEY)
        )
        sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        coverage_table.upsert(
            batch_totals_df.unionByName(existing_totals_df)
            .groupBy(*_STATION_MONTH_KEY)
            .agg(*sum_exprs),
            batch_id,
        )

    def quarantine_skipped_files() -> None:
        files_df = with_station(
            name_files(read_skipped_files(spark, raw_dir), study), registry
        )
        reason_expr = (
            f"if(station_id IS NULL, {UNRESOLVED_REASON}, 'empty_file') AS reason"
        )
        output.append_batch(
            "unresolved_files",
            files_df.selectExpr("source_file", reason_expr),
            _SKIPPED_FILES_BATCH_ID,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate because Spark lists a batch's files twice if one has a name like `copy[1].csv`.
        with cached(
            with_station(batch_df.dropDuplicates(["source_file"]), registry)
        ) as files_df:
            readings_df = typed_rows(
                resolved_files(files_df),
                "station_id",
                "city",
                "file_year",
                "source_file",
            )
            run_concurrently(
                spark,
                lambda: append_and_update_coverage(
                    readings_df.filter("obs_date IS NOT NULL"), batch_id
                ),
                lambda: output.append_batch(
                    "undated_rows", readings_df.filter("obs_date IS NULL"), batch_id
                ),
                lambda: output.append_batch(
                    "unresolved_files", unresolved_files(files_df), batch_id
                ),
            )
        if pace.every:
            quarantine_skipped_files()

    quarantine_skipped_files()
    file_stream = parse_files(
        name_files(read_folder_stream(spark, raw_dir, pace.files_per_batch), study)
    )
    run(output, pace, station_files=for_each_batch(file_stream, process_batch))
    return coverage_table.read().select(
        "station_id",
        calendar.year_month("month").alias("year_month"),
        "n_rows",
        F.col("pm25_n").alias("n_obs"),
        mean_from_totals(PM25).alias("pm25_mean"),
    )
