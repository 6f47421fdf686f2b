"""Read folders of small text files as one row per file: `file_name` and `csv_text`.

Each file has its own header and must be validated as a whole, which Spark's CSV reader can't do:
it binds columns by position and doesn't expose empty files or record order. A file holds one
station-year or one log, so it is small, and the files are distributed across the executors.

Empty, hidden and nested files are all included, since failed downloads must show up in the audits.
`file_name` is the path relative to the folder. Names that are unsafe for the filesystem are encoded
with `encode_file_name` on write and decoded on read.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hazeline.sources.listing import (
    IS_HIDDEN,
    SCAN_OPTIONS,
    SCAN_SCHEMA,
    Listing,
    list_files,
    with_relative_paths,
)
from hazeline.sources.storage import Location
from hazeline.sources.tables import SCHEMAS, read_table

# A folder path or a precomputed listing of it.
Folder = str | Listing

_ENCODED_PREFIX = "encoded-names/"
_UNSAFE_NAME_PATTERN = re.compile(
    r"\A(?:[_.]|\Z|encoded-names\Z)|[/:\\*?\[\]{}\x00-\x1f]|\._COPYING_\Z"
)
_MAX_NAME_LENGTH = 200


def is_archive(folder: Folder) -> bool:
    """Return whether the path is a Parquet archive of files, the recommended format for millions of files."""
    return _get_folder_path(folder).endswith(".parquet")


def encode_file_name(file_name: str) -> str:
    """Return a relative storage path that decodes to `file_name` on read.

    Names that are too long, are hidden or contain special characters are hex-encoded and split across
    subfolders as needed. Safe names are returned unchanged.
    """
    if len(file_name.encode()) <= _MAX_NAME_LENGTH and not _UNSAFE_NAME_PATTERN.search(
        file_name
    ):
        return file_name
    return (
        _ENCODED_PREFIX
        + "/".join(re.findall(f".{{1,{_MAX_NAME_LENGTH}}}", file_name.encode().hex()))
        + "x"
    )


def read_archive(spark: SparkSession, archive: Folder, table: str) -> DataFrame:
    """Read the files in a Parquet archive. Raise `FileNotFoundError` if it is missing or empty."""
    path = _get_folder_path(archive)
    if (
        not Location(spark, path).exists()
        or (files_df := read_table(spark, path, table)).isEmpty()
    ):
        raise FileNotFoundError(f"{path} holds no files")
    return files_df


def read_folder(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read every file in a folder or archive. Fail if the folder is empty or has only hidden files."""
    if is_archive(folder):
        return read_archive(spark, folder, "station_files")
    listing = folder if isinstance(folder, Listing) else list_files(spark, folder)
    if listing.n_files == listing.n_hidden:
        raise FileNotFoundError(
            f"{_get_folder_path(folder)} holds no files, or only hidden ones"
        )
    return _decode_files(listing.contents(), folder)


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the single file at `path`, regardless of its name."""
    listing = list_files(spark, path)
    if listing.files.filter("path = ''").isEmpty():
        raise FileNotFoundError(f"{path} is a folder, not a file")
    return _decode_files(listing.contents(), path)


def read_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream each text file that lands in the folder once, excluding those covered by `read_skipped_files`."""
    stream_df = _create_stream_reader(spark, files_per_batch).load(
        str(folder), "binaryFile", SCAN_SCHEMA, **SCAN_OPTIONS
    )
    return _decode_files(
        with_relative_paths(stream_df, Location(spark, folder)), folder
    )


def read_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's empty and hidden files, which Spark's streaming file source skips."""
    return _decode_files(
        list_files(spark, folder).contents(f"length = 0 OR {IS_HIDDEN}"), folder
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in the folder, using the declared schema of `table`."""
    return _create_stream_reader(spark, files_per_batch).load(
        str(folder), "parquet", SCHEMAS[table]
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the latest, which is common for copied downloads.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _get_folder_path(folder: Folder) -> str:
    return (
        folder.location.path if isinstance(folder, Listing) else str(folder).rstrip("/")
    )


def _decode_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Reverse `encode_file_name` and decode contents as UTF-8. If `folder` is a single file, use its base name."""
    path = F.coalesce(
        F.nullif("path", F.lit("")), F.lit(_get_folder_path(folder).rpartition("/")[2])
    )
    decoded_name = F.unhex(
        F.translate(F.substr(path, F.lit(len(_ENCODED_PREFIX) + 1)), "/x", "")
    ).cast("string")
    file_name = F.coalesce(
        F.when(path.startswith(_ENCODED_PREFIX), F.try_validate_utf8(decoded_name)),
        path,
    )
    return files_df.select(
        file_name.alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text"),
    )
