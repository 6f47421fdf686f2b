"""Read the tables in a data directory with explicit schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hazeline.measures import MEASURES
from hazeline.sources.csv import read_csv
from hazeline.sources.keyed_table import KeyedTable
from hazeline.sources.storage import Location
from hazeline.study import DEFAULT_STUDY, Study

STUDY_FILE = "study.json"
READING_KEY = ("station_id", "obs_date")

MEASURE_FIELDS = ", ".join(f"{measure} double" for measure in MEASURES)

SCHEMAS = {
    "stations": """
        station_id string, city string, file_token string, station_name string,
        display_name string, operating_agency string, geographic_role string, selected string,
        selection_reason string, latitude string, longitude string""",
    "station_days": f"""
        station_id string, city string, obs_date date, file_year int, {MEASURE_FIELDS},
        source_file string""",
    "stage_events": """
        event_id string, city string, row_no int, order_date date, effective_date date,
        season string, action_type string, stage_from int, stage_to int, event_direction string,
        immediate_effect string, official_order_title string, official_source string,
        notes string, verified string""",
    "stage_names": "stage_label string, stage int",
    "reading_updates": f"""
        update_id bigint, station_id string, obs_date date, issued_at timestamp,
        {MEASURE_FIELDS}""",
    "stored_panel": """
        event_id string, city string, station_id string, rel_day int, calendar_date date, pm25_ugm3 double""",
    "station_files": "file_name string, csv_text string",
    "log_files": "log_id bigint, city string, version_no int, csv_text string",
}
_FALLBACK_TABLES = {"stations": "station_dimension", "stored_panel": "event_panel"}


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read `path` with the schema for `table_name`, as CSV if it ends in `.csv` and as Parquet otherwise."""
    if path.endswith(".csv"):
        return read_csv(spark, path, SCHEMAS[table_name], line_end=None)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    # Spark puts partition columns last regardless of the schema, so restore the declared order.
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return df if df.columns == columns else df.select(*columns)


def filter_verified(entries_df: DataFrame) -> DataFrame:
    """Return the log entries verified against the official order. Only these count as events."""
    return entries_df.filter("verified = 'Yes'")


def _dimension_to_registry(dimension_df: DataFrame) -> DataFrame:
    """Convert the station dimension to registry columns. `file_token` is null because the dimension omits it."""
    return dimension_df.selectExpr(
        "* EXCEPT (selected)",
        "string(selected = 1) AS selected",
        "string(NULL) AS file_token",
    )


class Tables:
    """A data directory that stores each table as `<name>.parquet` or `<name>.csv`.

    Job output directories are also supported: readings can come from the keyed table that corrections are
    upserted into, and `station_dimension` and `event_panel` are fallbacks for `stations` and `stored_panel`.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, table_name: str) -> DataFrame:
        for suffix in ("parquet", "csv"):
            path = f"{self.data_dir}/{table_name}.{suffix}"
            if Location(self.spark, path).exists():
                return read_table(self.spark, path, table_name)
        keyed_table_root = Location(self.spark, f"{self.data_dir}/{table_name}")
        if table_name == "station_days" and (keyed_table_root / "snapshots").exists():
            return KeyedTable(
                keyed_table_root, StructType.fromDDL(SCHEMAS[table_name]), READING_KEY
            ).read()
        if (
            table_name in _FALLBACK_TABLES
            and (
                fallback := Location(
                    self.spark,
                    f"{self.data_dir}/{_FALLBACK_TABLES[table_name]}.parquet",
                )
            ).exists()
        ):
            df = self.spark.read.parquet(fallback.path)
            return (_dimension_to_registry(df) if table_name == "stations" else df).to(
                StructType.fromDDL(SCHEMAS[table_name])
            )
        raise FileNotFoundError(
            f"{self.data_dir} holds neither {table_name}.parquet nor {table_name}.csv"
        )

    @cached_property
    def study(self) -> Study:
        """The study configuration from `study.json`, or the defaults if the file is missing."""
        config_file = Location(self.spark, self.data_dir) / STUDY_FILE
        return (
            Study.from_json(config_file.read_text())
            if config_file.exists()
            else DEFAULT_STUDY
        )

    @cached_property
    def registry(self) -> DataFrame:
        """The station registry: one row per station, with all columns as strings."""
        return self.read("stations")

    @cached_property
    def readings(self) -> DataFrame:
        """Daily readings: one row per station and day."""
        return self.read("station_days")

    @cached_property
    def entries(self) -> DataFrame:
        """All typed log entries, including unverified ones."""
        return self.read("stage_events")

    @cached_property
    def events(self) -> DataFrame:
        """The verified stage changes."""
        return filter_verified(self.entries)
