"""Recursive file listing and reading, distributed across the executors.

Spark's built-in file sources hold the listing on the driver and skip empty files, hidden files and hidden
directories. Here, tasks list the directories one level at a time, and the listing is checkpointed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.errors import DataError
from hazeline.execution import checkpoint, configure_worker_import_path
from hazeline.sources.storage import Location

# Maps Hadoop URI schemes to Arrow schemes for the file systems that Arrow supports natively.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
}
BYTES_PER_TASK, FILES_PER_TASK = 64 << 20, 4096
BYTES_PER_BATCH = 4 << 20
ENTRIES_PER_BATCH = 10_000

SUCCESS_MARKER = "_SUCCESS"
# Matches the paths that Spark's batch and streaming file sources ignore.
IS_HIDDEN = r"path RLIKE r'(?:\A|/)(?!_(?:common_)?metadata)(?:\.|_(?![^/]*=)|[^/]*\._COPYING_(?:/|\z))'"

SCAN_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
SCAN_OPTIONS = {
    "recursiveFileLookup": True,
    # Hadoop's local checksum file lookup fails on file names that contain a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_ENTRY_SCHEMA = "path string, length bigint, modified_ns bigint, is_folder boolean"


@dataclass(frozen=True)
class Listing:
    """The `files` under a location: relative `path` (empty if the location is a file), `length` and `modified_ns`."""

    location: Location
    files: DataFrame
    n_files: int
    n_hidden: int
    n_bytes: int

    def contents(self, condition: str = "true") -> DataFrame:
        """Return the `path` and `content` of files matching `condition`. Reading fails if a listed file is missing."""
        spark = self.location.spark
        uri = _to_arrow_uri(self.location)
        if uri is None:
            return self.files.filter(condition).select("path", "content")
        n_tasks = max(self.n_bytes // BYTES_PER_TASK, self.n_files // FILES_PER_TASK, 1)
        n_tasks = max(n_tasks, min(spark.sparkContext.defaultParallelism, self.n_files))
        paths = self.files.filter(condition).select("path").repartition(n_tasks, "path")
        contents_df = paths.mapInArrow(
            partial(_read_file_batches, uri), "path string, content binary"
        )
        # Spark would estimate the size of the contents from the listing and might broadcast them. A union
        # with an empty RDD, which has no size statistics, makes the size unknown and prevents that.
        return contents_df.union(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), contents_df.schema)
        )


def list_files(spark: SparkSession, path: str) -> Listing:
    """Recursively list the files at `path`, excluding an empty top-level `_SUCCESS` marker."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"{location.path} does not exist")
    if (uri := _to_arrow_uri(location)) is None:
        return _list_with_spark(location)

    configure_worker_import_path(spark)
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    files_df = None
    totals = (0, 0, 0)
    while True:
        entries_df = folders.mapInArrow(
            partial(_list_entries, uri), _ENTRY_SCHEMA
        ).filter(f"path != '{SUCCESS_MARKER}' OR length > 0")
        level_df = checkpoint(entries_df)
        n_folders, *level_totals = level_df.selectExpr(
            "count_if(is_folder)",
            "count_if(NOT is_folder)",
            f"count_if(NOT is_folder AND {IS_HIDDEN})",
            "coalesce(sum(length), 0)",
        ).collect()[0]
        level_files_df = level_df.filter("NOT is_folder").drop("is_folder")
        files_df = (
            level_files_df if files_df is None else files_df.union(level_files_df)
        )
        totals = tuple(map(sum, zip(totals, level_totals)))
        if not n_folders:
            return Listing(location, files_df, *totals)
        n_tasks = min(n_folders, int(spark.conf.get("spark.sql.shuffle.partitions")))
        folders = (
            level_df.filter("is_folder").select("path").repartition(n_tasks, "path")
        )


def with_relative_paths(scan_df: DataFrame, base_dir: Location) -> DataFrame:
    """Make `path` relative to `base_dir` in a binary file scan or stream. URL decoding preserves a literal `+`."""
    relative_path = F.regexp_replace(
        "_metadata.file_path",
        rf"\A[\w+.-]+:(?://[^/]*)?(?:/[^/]+){{{base_dir.depth}}}/?",
        "",
    )
    return scan_df.withColumn(
        "path", F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    )


def _to_arrow_uri(location: Location) -> str | None:
    scheme, _, rest = location.uri.partition(":")
    return f"{ARROW_SCHEMES[scheme]}:{rest}" if scheme in ARROW_SCHEMES else None


def _list_with_spark(location: Location) -> Listing:
    """Fall back to a Spark scan on file systems that Arrow does not support. Raise if the scan skips any files."""
    scan_df = with_relative_paths(
        location.spark.read.load(
            location.path, "binaryFile", SCAN_SCHEMA, **SCAN_OPTIONS
        ),
        location,
    )
    n_files, n_bytes = scan_df.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    if n_files < location.count_files() - location.is_complete():
        raise DataError(
            f"{location.path} holds empty or hidden files, which can't be read on this file system"
        )
    files_df = scan_df.selectExpr(
        "path",
        "length",
        "unix_micros(modificationTime) * 1000 AS modified_ns",
        "content",
    )
    return Listing(location, files_df, n_files, 0, n_bytes)


def _list_entries(
    uri: str, folders: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for full_path in (
        _join_path(root, path)
        for batch in folders
        for path in batch["path"].to_pylist()
    ):
        file_info = file_system.get_file_info(full_path)
        entries = (
            [file_info]
            if file_info.is_file
            else file_system.get_file_info(fs.FileSelector(full_path))
        )
        for start in range(0, len(entries), ENTRIES_PER_BATCH):
            chunk = entries[start : start + ENTRIES_PER_BATCH]
            yield pa.record_batch(
                {
                    "path": [entry.path[len(root) :].lstrip("/") for entry in chunk],
                    "length": [entry.size or 0 for entry in chunk],
                    "modified_ns": [entry.mtime_ns or 0 for entry in chunk],
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in chunk
                    ],
                }
            )


def _read_file_batches(
    uri: str, paths: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    buffer, n_bytes = [], 0
    for path in (path for batch in paths for path in batch["path"].to_pylist()):
        with file_system.open_input_file(_join_path(root, path)) as file:
            buffer.append({"path": path, "content": file.read()})
        if (n_bytes := n_bytes + len(buffer[-1]["content"])) >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _join_path(root: str, path: str) -> str:
    return f"{root.rstrip('/')}/{path}" if path else root
