"""Read manually maintained stage change logs, preserving the raw values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.sources.folders import (
    Folder,
    is_archive,
    read_archive,
    read_file,
    read_folder,
)
from hazeline.sources.tables import Tables

# Required header columns of a log, in order.
LOG_COLUMNS = (
    "event_id",
    "order_date",
    "effective_date",
    "season",
    "action_type",
    "stage_from",
    "stage_to",
    "event_direction",
    "immediate_effect",
    "official_order_title",
    "official_source",
    "notes",
    "verified",
)

# Log files are named `<log_id>_<city>_v<version_no>.csv`, with the city percent-encoded.
_FILE_NAME_PATTERN = r"\A(-?\d+)_(.*)_v(-?\d+)\.csv\z"
# An RFC 4180 record: everything up to an unquoted line ending.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
# A quoted or unquoted field and its trailing comma. Spark's CSV parser would end a record at NUL or U+FFFF.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_HEADER_PATTERN = (
    r"\A" + ",".join(f'(?:{name}|"{name}")' for name in LOG_COLUMNS) + r"\z"
)


def read_log_folder(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read a folder or archive as one row per log: `log_id`, `city`, `version_no` and `csv_text`.

    A file name that doesn't match the pattern fails the job, since the file might be a city's latest log.
    Only hidden non-CSV files, such as file manager metadata, are skipped.
    """
    if is_archive(folder):
        return read_archive(spark, folder, "log_files")
    error_message = F.concat(
        "file_name", F.lit(" is not named <log_id>_<city>_v<version_no>.csv")
    )
    file_name = F.coalesce(
        F.regexp_substr("file_name", F.lit(_FILE_NAME_PATTERN)),
        F.raise_error(error_message),
    )
    files_df = read_folder(spark, folder).filter(
        "file_name NOT RLIKE '(^|/)[_.]' OR endswith(file_name, '.csv')"
    )
    logs_df = files_df.select(
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1)
        .cast("bigint")
        .alias("log_id"),
        F.url_decode(F.regexp_extract(file_name, _FILE_NAME_PATTERN, 2)).alias("city"),
        F.regexp_extract(file_name, _FILE_NAME_PATTERN, 3)
        .cast("int")
        .alias("version_no"),
        "csv_text",
    )
    # Several checks read the logs, so rebalance and checkpoint to open the many small files only once.
    return checkpoint(logs_df.hint("rebalance"))


def read_log_file(spark: SparkSession, path: str, version_no: int) -> DataFrame:
    """Read a single log with any file name, setting `city` to an empty string and `log_id` to `version_no`."""
    return read_file(spark, path).selectExpr(
        f"{version_no}L AS log_id",
        "'' AS city",
        f"{version_no} AS version_no",
        "csv_text",
    )


def load_logs(tables: Tables, log_dir: str | None) -> DataFrame:
    """Load logs from `log_dir`, or from the data folder's `log_files` table if `log_dir` is None."""
    return (
        tables.read("log_files")
        if log_dir is None
        else read_log_folder(tables.spark, log_dir)
    )


def split_logs(log_files: DataFrame) -> DataFrame:
    """Split each log into its `header` and non-empty `records`, flagging valid headers in `header_ok`."""
    return (
        log_files.withColumn(
            "lines", F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 0)
        )
        .selectExpr(
            "log_id",
            "city",
            "version_no",
            "coalesce(get(lines, 0), '') AS header",
            "slice(lines, 2, size(lines)) AS records",
        )
        .withColumn("header_ok", F.rlike("header", F.lit(_HEADER_PATTERN)))
    )


def parse_log_records(log_files: DataFrame) -> DataFrame:
    """Parse logs with a valid header into rows of string columns, numbered from 1.

    Values are not trimmed or cast; empty and missing fields become empty strings.
    """
    # Parse inside the generator so Spark doesn't repeat the parsing in every pushed-down filter.
    parsed_records = F.transform(F.expr("if(header_ok, records, NULL)"), _parse_cells)
    return (
        split_logs(log_files)
        .select(
            "log_id", "city", F.posexplode(parsed_records).alias("position", "cells")
        )
        .selectExpr(
            "log_id",
            "city",
            "position + 1 AS row_no",
            *(
                f"coalesce(get(cells, {index}), '') AS {name}"
                for index, name in enumerate(LOG_COLUMNS)
            ),
        )
    )


def _parse_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.like('"%"'), unescaped).otherwise(cell)

    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL_PATTERN)),
        unquote,
    )
