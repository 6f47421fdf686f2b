"""Read and write CSV that is compatible with other tools and round-trips losslessly."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180 quoting in UTF-8, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Quoted fields may contain line breaks, so files aren't splittable and each is read by a single task.
ROWS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV with headers, ISO dates and nulls as empty fields. Empty strings are written as `""`.

    Files are capped at `ROWS_PER_FILE` rows, or at the session's `maxRecordsPerFile` limit if it is lower.
    """
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    writer = df.write.option(
        "maxRecordsPerFile",
        session_limit if 0 < session_limit < ROWS_PER_FILE else ROWS_PER_FILE,
    )
    writer.csv(
        path, mode=mode, lineSep="\n", timestampFormat=_TIMESTAMP_FORMAT, **_CSV_OPTIONS
    )


def record_count(df: DataFrame) -> Column:
    """Return an aggregate counting the records `write_csv` writes. Spark skips rows whose only column is null."""
    return F.count(F.coalesce("*") if len(df.columns) == 1 else "*")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read CSV with an explicit schema, failing on any header or value that doesn't match it.

    Pass `line_end=None` to auto-detect the line ending of each file written by other tools.
    """
    # Spark reads `""` as null unless `nullValue` is a sentinel that never occurs in the data.
    return spark.read.csv(
        path,
        schema=schema,
        lineSep=line_end,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
