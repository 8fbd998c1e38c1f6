"""Versioned Parquet tables that support atomic, idempotent merges."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    concat,
    lit,
    max_by,
    split_part,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from aislecast.operators.skew import partition_by
from aislecast.storage import cached, list_names

_PARTITION_COLUMN = "part"
_VERSION_COLUMN = "version"
_SUCCESS_MARKER = "_SUCCESS"
_DELTA_SUFFIX = "-delta"

# Broadcast a batch's keys to the scan of the stored table if it has at most this many rows.
MAX_BROADCAST_KEYS = 200_000


class StoredTable:
    """A table stored under ``<path>/version=<n>/part=<p>``, where ``partition`` computes ``p``.

    Each write adds a version containing only the changed partitions, and is committed once Spark
    writes the success marker. Readers load each partition from its latest committed version, so
    an interrupted write is never visible and writing the same version twice is idempotent.
    Only one writer at a time is supported. ``partition`` must be a non-null integer expression.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: Column):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition = partition
        self._complete: dict[int, list[str]] = {}

    def versions(self) -> dict[int, list[str]]:
        """Return the partition folders of each committed version, oldest version first."""
        for version in map(
            int,
            _parse_partition_values(list_names(self.spark, self.path), _VERSION_COLUMN),
        ):
            if version not in self._complete:
                names = list_names(self.spark, self._folder(version))
                if _SUCCESS_MARKER in names:
                    self._complete[version] = _parse_partition_values(
                        names, _PARTITION_COLUMN
                    )
        return dict(sorted(self._complete.items()))

    @property
    def last_version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max(self.versions(), default=-1)

    def partitions(self, before: int | None = None) -> dict[int, list[str]]:
        """Map each partition to its data folders, currently or ``before`` a given version."""
        folders: dict[int, list[str]] = {}
        for version, name, folder in self._written():
            if before is None or version < before:
                part = int(name.removesuffix(_DELTA_SUFFIX))
                prior_folders = (
                    folders.get(part, []) if name.endswith(_DELTA_SUFFIX) else []
                )
                folders[part] = [*prior_folders, folder]
        return folders

    def superseded(self) -> list[str]:
        """Return the folders that are no longer read. Deleting them is left to the caller."""
        active_folders = set(self._folders())
        return [
            folder for _, _, folder in self._written() if folder not in active_folders
        ]

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of ``df``."""
        return [part for (part,) in df.select(self.partition).distinct().collect()]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        return self.spark.read.schema(self.schema).parquet(*self._folders(partitions))

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the partitions present in ``df``, by default as the next version."""
        if version is None:
            version = self.last_version + 1
        if version in self.versions():
            return
        (
            df.select(*self.schema.names)
            .to(self.schema)
            .withColumn(_PARTITION_COLUMN, self._folder_name())
            .hint("rebalance", _PARTITION_COLUMN)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(
                self._folder(version), mode="overwrite", partitionBy=_PARTITION_COLUMN
            )
        )

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> list[int]:
        """Rewrite the partitions affected by ``updates`` and return their partition values.

        ``combine`` reduces the union of their existing rows and the updates to the new rows.
        Columns missing from ``updates`` are filled with null.
        """
        affected_partitions = self.partitions_of(updates)
        unioned = self.read(affected_partitions).unionByName(
            updates, allowMissingColumns=True
        )
        self.replace(combine(unioned), version)
        return affected_partitions

    def upsert(
        self, updates: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> None:
        """Insert ``updates``, replacing any existing rows that match on ``keys``."""
        with cached(updates):
            existing = self.read(self.partitions_of(updates))
            n_rows = existing.count() + updates.count()
            target, update_keys = (
                partition_by(df, n_rows, *keys)
                for df in (existing, updates.select(*keys))
            )
            unchanged = target.join(update_keys, list(keys), "left_anti")
            self.replace(
                unchanged.unionByName(updates.select(*self.schema.names)), version
            )

    def _folder_name(self) -> Column:
        return self.partition

    def _folders(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> list[str]:
        return [
            folder
            for part, folders in self.partitions(before).items()
            if partitions is None or part in partitions
            for folder in folders
        ]

    def _written(self) -> list[tuple[int, str, str]]:
        return [
            (version, name, f"{self._folder(version)}/{_PARTITION_COLUMN}={name}")
            for version, names in self.versions().items()
            for name in names
        ]

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_COLUMN}={version}"


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per ``keys``, designed for frequent small writes.

    Each write stores only its own rows as a partition delta, and readers take the latest version
    of each key. Once a partition spans ``max_folders`` folders, the next write compacts it into
    one. Keys must be non-null, and a key must always map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column,
        keys: Sequence[str],
        max_folders: int = 16,
    ):
        super().__init__(spark, path, schema, partition)
        self.keys = list(keys)
        self.max_folders = max_folders

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        return self._newest(self._scan(partitions))

    def read_matching(
        self, df: DataFrame, join_columns: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Read the rows matching ``df`` on ``join_columns``, currently or ``before`` a version.

        ``join_columns`` must be immutable for each key. Only the partitions in ``df`` are scanned.
        """
        partition_counts = dict(df.groupBy(self.partition).count().collect())
        lookup_keys = df.select(*join_columns).distinct()
        if sum(partition_counts.values()) <= MAX_BROADCAST_KEYS:
            lookup_keys = broadcast(lookup_keys)
        return self._newest(
            self._scan(partition_counts, before).join(
                lookup_keys, list(join_columns), "left_semi"
            )
        )

    def put(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` by key, compacting any partitions that have reached ``max_folders``."""
        if partitions_to_compact := self._crowded():
            unchanged = self.read(partitions_to_compact).join(
                df.select(*self.keys), self.keys, "left_anti"
            )
            df = unchanged.unionByName(df.select(*self.schema.names))
        self.replace(df, version)

    def absorb(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Apply ``combine`` to ``updates`` and the existing rows with their keys, then upsert."""
        existing = self.read_matching(updates, self.keys)
        self.put(
            combine(existing.unionByName(updates, allowMissingColumns=True)), version
        )

    def superseded(self) -> list[str]:
        """Return the superseded folders, excluding those needed to replay the last version."""
        replay_folders = set(self._folders(before=self.last_version))
        return [
            folder for folder in super().superseded() if folder not in replay_folders
        ]

    def _crowded(self) -> list[int]:
        return [
            part
            for part, folders in self.partitions().items()
            if len(folders) >= self.max_folders
        ]

    def _folder_name(self) -> Column:
        suffix = when(self.partition.isin(self._crowded()), "").otherwise(_DELTA_SUFFIX)
        return concat(self.partition.cast("string"), suffix)

    def _scan(
        self, partitions: Collection[int] | None, before: int | None = None
    ) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(
            *self._folders(partitions, before)
        )
        version_folder = split_part("_metadata.file_path", lit("/"), lit(-3))
        return df.withColumn(
            "_version", substring_index(version_folder, "=", -1).cast("long")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), "_version").alias("row")
        return df.groupBy(*self.keys).agg(latest_row).select("row.*")


def _parse_partition_values(names: Sequence[str], key: str) -> list[str]:
    return [name.partition("=")[2] for name in names if name.startswith(f"{key}=")]
