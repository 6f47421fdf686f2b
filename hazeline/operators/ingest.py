"""Build the station-day table from parsed station files. No value is imputed or clipped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.measures import MEASURES
from hazeline.operators.file_audit import UNRESOLVED_REASON, missing_columns
from hazeline.sources.station_files import RAW_SCHEMA, typed_rows
from hazeline.sources.tables import READING_KEY


def repartition_by_station(files: DataFrame) -> DataFrame:
    """Range-partition files by station, or by `source_file` if unresolved. This is the only shuffle in an ingest."""
    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.withColumn(
        "owner", F.coalesce("station_id", "source_file")
    ).repartitionByRange(n_partitions, "owner")


def validate_rows(files: DataFrame) -> DataFrame:
    """Validate parsed files from `repartition_by_station` and return their rows ordered by station and date.

    Invalid rows have a `reason`. A file with an unresolved station or a missing column yields a single
    row with `refusal` set. All rows of a duplicated station-day are quarantined, because there is no
    way to tell which is correct.
    """
    missing_columns_reason = F.concat(
        F.lit("missing_columns: "), F.nullif(missing_columns(RAW_SCHEMA), F.lit(""))
    )
    validated_files = files.withColumn(
        "refusal",
        F.when(F.isnull("station_id"), F.expr(UNRESOLVED_REASON)).otherwise(
            missing_columns_reason
        ),
    )
    metadata_columns = (
        "owner",
        "station_id",
        "city",
        "station_name",
        "file_year",
        "source_file",
        "refusal",
    )
    rows = typed_rows(validated_files, *metadata_columns, only_if="refusal IS NULL")
    return rows.withColumn(
        "n_rows", F.count("*").over(Window.partitionBy("owner", "obs_date"))
    ).selectExpr(
        "* EXCEPT (owner, n_rows)",
        """CASE WHEN obs_date IS NULL THEN 'unreadable_timestamp'
                WHEN n_rows > 1 THEN 'repeated_station_day' END AS reason""",
    )


def get_quarantined_files(validated_rows: DataFrame) -> DataFrame:
    """Return the files rejected in full, with the rejection reason."""
    return validated_rows.filter("refusal IS NOT NULL").selectExpr(
        "source_file", "refusal AS reason"
    )


def station_days(validated_rows: DataFrame) -> DataFrame:
    """Return the station-day rows that passed validation."""
    return validated_rows.filter("reason IS NULL").select(
        "station_id",
        "city",
        "station_name",
        "file_year",
        "obs_date",
        *MEASURES,
        "source_file"
    )


def get_quarantined_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their source file and row number."""
    invalid_rows = validated_rows.filter("reason IS NOT NULL AND row_no IS NOT NULL")
    return invalid_rows.select(
        "source_file", "row_no", "reason", *READING_KEY, *MEASURES
    )
