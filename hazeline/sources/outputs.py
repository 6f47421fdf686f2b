"""The output directory for a job's tables and reports."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazeline.execution import run_concurrently, scratch_path
from hazeline.sources.csv import read_csv, record_count, write_csv
from hazeline.sources.storage import Location
from hazeline.sources.tables import STUDY_FILE
from hazeline.study import Study

_OWNER_MARKER = "_hazeline"


class OutputFolder:
    """A directory of named outputs. Writing to an existing name overwrites only that output.

    The directory must be new, empty or marked by an earlier job, so a mistyped path cannot overwrite
    unrelated files. If no path is given, a new directory is created under `spark.checkpoint.dir`.
    Jobs that read and write tables with the same name should pass their input path as `apart_from`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        apart_from: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, path or scratch_path(spark, "output"))
        if apart_from is not None and Location(spark, apart_from).uri == self.root.uri:
            raise FileExistsError(
                f"{self.root.path} is also the input, whose tables would be replaced"
            )
        existing_names = self.root.names()
        if not existing_names:
            (self.root / _OWNER_MARKER).write_text(
                "Jobs replace the outputs in this folder.\n"
            )
        elif _OWNER_MARKER not in existing_names:
            raise FileExistsError(
                f"{self.root.path} holds other files; choose an empty folder"
            )

    def path(self, name: str) -> str:
        if any(segment in ("", ".", "..") for segment in name.split("/")):
            raise ValueError(f"{name!r} is not the name of an output")
        return f"{self.root.path}/{name}"

    def table_path(self, name: str) -> str:
        """Return the table's path, following the data directory layout so downstream jobs can read it as input."""
        return f"{self.path(name)}.parquet"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        path = self.table_path(name)
        writer = df.write.option("partitionOverwriteMode", "static").partitionBy(
            *partition_by
        )
        writer.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch to a Parquet table idempotently: a replayed batch overwrites its own partition."""
        path = f"{self.table_path(name)}/batch={batch_id}"
        df.write.parquet(path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(path)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV directory and read it back. Array columns are serialized as JSON."""
        array_columns = (
            column for column, dtype in df.dtypes if dtype.startswith("array")
        )
        df = df.withColumns({column: F.to_json(column) for column in array_columns})
        write_csv(df, self.path(name), mode="overwrite")
        return read_csv(self.spark, self.path(name), df.schema)

    def write_csvs(self, outputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple CSV outputs concurrently and read them back."""
        write_tasks = (
            partial(self.write_csv, name, df) for name, df in outputs.items()
        )
        return dict(zip(outputs, run_concurrently(self.spark, *write_tasks)))

    def write_counted_csvs(
        self, outputs: Mapping[str, DataFrame]
    ) -> tuple[dict[str, DataFrame], dict[str, int]]:
        """Like `write_csvs`, but also return row counts, observed during the write to avoid an extra scan."""
        observations = {name: Observation() for name in outputs}
        written_dfs = self.write_csvs(
            {
                name: df.observe(observations[name], record_count(df).alias("n_rows"))
                for name, df in outputs.items()
            }
        )
        return written_dfs, {
            name: observation.get["n_rows"]
            for name, observation in observations.items()
        }

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Like `write_csv`, but rebalance first so a small result is written to as few files as its size allows."""
        return self.write_csv(name, df.hint("rebalance"))

    def write_reports(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return self.write_csvs(
            {name: df.hint("rebalance") for name, df in reports.items()}
        )

    def write_tables(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Write multiple tables concurrently and read them back."""
        partition_columns = partition_by or {}
        write_tasks = (
            partial(
                self.write_table, name, tables[name], partition_columns.get(name, ())
            )
            for name in tables
        )
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def write_study(self, study: Study) -> None:
        """Write the study configuration alongside the tables for downstream readers."""
        (self.root / STUDY_FILE).write_text(study.to_json())

    def write_verdicts(self, subject: str, results_df: DataFrame) -> DataFrame:
        """Write the `passed` status of each validation check on `subject` for a scheduler to read."""
        return self.write_csv(f"verdicts/{subject}", results_df)

    def all_passed(self, subject: str) -> bool:
        results_df = self.spark.read.csv(self.path(f"verdicts/{subject}"), header=True)
        return results_df.filter("passed != 'true'").isEmpty()
