"""A Parquet table that supports upserts by key, writing only the changed rows."""

import json
from collections.abc import Collection, Sequence
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructType

from hazeline.sources.lookups import semi_join_keys, anti_join_keys
from hazeline.sources.storage import Location

CHANGES_PER_SNAPSHOT = 20
KEY_BUCKETS = 16

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_PARTS_FILE = "_parts.json"


class KeyedTable:
    """A merge-on-read table: partitions in `snapshots/version=N/part=P` plus later deltas in `changes/version=M`.

    Snapshots are partitioned by the month of the key's date column or, if it has none, by a hash bucket
    of the first key column. Lookups prune partitions, and compaction rewrites only those that changed.
    Each snapshot's `_parts.json` manifest maps partitions to the versions that store them. Unreferenced
    directories are left to the storage retention policy.

    Versions are consecutive from 0, become visible only when fully written, and are then immutable.
    Writes can therefore be retried after a failure at any point, and readers never see a partial
    change. Concurrent writers are not supported.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType,
        key: Sequence[str],
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ):
        self.spark = root.spark
        self.root = root
        self.schema = schema
        self.key = list(key)
        self.changes_per_snapshot = changes_per_snapshot
        self._date = next(
            (name for name in key if schema[name].dataType == DateType()), None
        )

    def next_version(self) -> int:
        snapshot_version, _, change_versions = self._live_versions()
        return max([snapshot_version, *change_versions]) + 1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just prior to version `before`.

        `matching` restricts the read to the given values of one or more key columns.
        """
        _, partition_versions, change_versions = self._live_versions(before)
        if (
            partition_versions
            and matching is not None
            and (self._date or self.key[0]) in matching.columns
        ):
            partition_versions = _filter_parts(
                partition_versions, self._parts_of(matching)
            )
        return self._resolve(partition_versions, change_versions, matching)

    def has_change(self, version: int) -> bool:
        return self._folder("changes", version).is_complete()

    def change(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by `version`."""
        return self._resolve({}, [version])

    def create(self, df: DataFrame) -> None:
        """Create the table from `df` if it does not already exist."""
        if self.next_version() == 0:
            self._write_snapshot(0, df, {})

    def upsert(
        self, df: DataFrame, version: int, deleting: DataFrame | None = None
    ) -> None:
        """Upsert `df` as `version`, unless that version is already committed. Keys in `df` must be unique.

        Rows whose keys are in `deleting` but not in `df` are deleted.
        """
        if version > self.next_version():
            raise ValueError(f"{self.root.path} lacks the versions before {version}")
        if not self.has_change(version):
            changes_df = df.select(*self.schema.names)
            if deleting is not None:
                tombstones_df = deleting.select(*self.key).join(
                    df, self.key, "left_anti"
                )
                changes_df = changes_df.unionByName(
                    tombstones_df.withColumn("is_deleted", F.lit(True)),
                    allowMissingColumns=True,
                )
            changes_df.write.option(_SUCCESS_MARKER_CONF, True).parquet(
                self._folder("changes", version).path, mode="overwrite"
            )

        _, partition_versions, change_versions = self._live_versions()
        if len(change_versions) >= self.changes_per_snapshot:
            changed_partitions = self._parts_of(self._changes(change_versions))
            compacted_df = self._resolve(
                _filter_parts(partition_versions, changed_partitions), change_versions
            )
            self._write_snapshot(
                change_versions[-1],
                compacted_df,
                _filter_parts(
                    partition_versions, partition_versions.keys() - changed_partitions
                ),
            )

    def _part(self) -> Column:
        month_expr = f"year({self._date}) * 100 + month({self._date})"
        return F.expr(
            f"string(coalesce({month_expr if self._date else f'pmod(xxhash64({self.key[0]}), {KEY_BUCKETS})'}, 0))"
        )

    def _parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`. Safe to collect: there is at most one per month or bucket."""
        return {
            partition for (partition,) in df.select(self._part()).distinct().collect()
        }

    def _folder(self, subdir: str, version: int) -> Location:
        return self.root / f"{subdir}/version={version}"

    def _write_snapshot(
        self, version: int, df: DataFrame, unchanged_partitions: dict[str, int]
    ) -> None:
        snapshot_dir = self._folder("snapshots", version)
        partitioned_df = df.select(*self.schema.names, self._part().alias("part")).hint(
            "rebalance", "part"
        )
        partitioned_df.write.option("partitionOverwriteMode", "static").parquet(
            snapshot_dir.path, "overwrite", "part"
        )
        written_partitions = {
            name.removeprefix("part="): version
            for name in snapshot_dir.names()
            if name.startswith("part=")
        }
        (snapshot_dir / _PARTS_FILE).write_text(
            json.dumps(unchanged_partitions | written_partitions)
        )

    def _live_versions(
        self, before: int | None = None
    ) -> tuple[int, dict[str, int], list[int]]:
        """Return the latest committed snapshot version (or -1), its manifest, and later committed change versions."""
        names = (self.root / "snapshots").names()
        candidate_versions = (
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )
        snapshot_version, partition_versions = -1, {}
        for version in sorted(
            (
                version
                for version in candidate_versions
                if before is None or version < before
            ),
            reverse=True,
        ):
            manifest = self._folder("snapshots", version) / _PARTS_FILE
            if manifest.exists() and (text := manifest.read_text()).endswith("}"):
                snapshot_version = version
                partition_versions = json.loads(text)
                break
        later_versions = (
            count(snapshot_version + 1)
            if before is None
            else range(snapshot_version + 1, before)
        )
        return (
            snapshot_version,
            partition_versions,
            list(takewhile(self.has_change, later_versions)),
        )

    def _resolve(
        self,
        partition_versions: dict[str, int],
        change_versions: Sequence[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        version_window = Window.partitionBy(*self.key).orderBy(F.desc("version"))
        changes_df = self._changes(change_versions)
        if matching is not None:
            changes_df = changes_df.join(matching, matching.columns, "left_semi")
        merged_df = changes_df
        if len(change_versions) > 1:
            merged_df = (
                merged_df.withColumn("age", F.row_number().over(version_window))
                .where("age = 1")
                .drop("age")
            )
        if partition_versions:
            snapshot_df = self._scan(
                "snapshots",
                [
                    f"version={version}/part={partition}"
                    for partition, version in partition_versions.items()
                ],
            )
            if matching is not None:
                snapshot_df = semi_join_keys(snapshot_df, matching).join(
                    merged_df, self.key, "left_anti"
                )
            elif change_versions:
                snapshot_df = anti_join_keys(snapshot_df, changes_df.select(*self.key))
            merged_df = merged_df.unionByName(snapshot_df.drop("part"))
        return merged_df.where("is_deleted IS NULL").select(*self.schema.names)

    def _changes(self, versions: Sequence[int]) -> DataFrame:
        return self._scan("changes", [f"version={version}" for version in versions])

    def _scan(self, subdir: str, relative_paths: Sequence[str]) -> DataFrame:
        schema = (
            StructType([*self.schema.fields])
            .add("is_deleted", "boolean")
            .add("version", "long")
        )
        if not relative_paths:
            return self.spark.createDataFrame(
                to_arrow_schema(schema).empty_table(), schema
            )
        base_path = (self.root / subdir).path
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{path}" for path in relative_paths))
        )


def _filter_parts(
    partition_versions: dict[str, int], partitions: Collection[str]
) -> dict[str, int]:
    return {
        partition: version
        for partition, version in partition_versions.items()
        if partition in partitions
    }
