"""Versioned Parquet tables with atomic writes."""

from collections import Counter
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.types import StructType

from shelfcast.functions.joins import (
    broadcast_or_merge,
    null_safe_join_condition,
    union_all,
)
from shelfcast.sources.folders import Folder
from shelfcast.sources.scratch import Scratch
from shelfcast.sources.shards import Shards
from shelfcast.sources.versions import WRITE_ID, Versions


class Table:
    """A table of Parquet folders, one per write and partition, tracked by a versioned manifest.

    Each write can include *notes*: small JSON metadata values committed atomically with its rows.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._versions = Versions(folder)

    @property
    def version(self) -> int:
        """The current version, equal to the number of committed writes."""
        return self._versions.latest()

    @property
    def schema(self) -> StructType:
        """The declared table schema."""
        return StructType.fromJson(self._pointer()["schema"])

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata since the last overwrite, or an empty dict if the table doesn't exist."""
        return self._pointer()["notes"] if self.exists() else {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version > 0

    def read(self, remarks: StructType = StructType()) -> DataFrame:
        """Read the current snapshot in a single scan.

        ``remarks`` describes extra columns that the latest write stored outside the table schema,
        such as a change reason. They are null for rows from earlier writes.
        """
        manifest = self._pointer()
        schema = StructType.fromJson(manifest["schema"])
        reader = self.folder.spark.read.schema(
            StructType([*schema, *remarks]).add(WRITE_ID, "string")
        )
        if manifest["folders"]:
            reader = reader.option("basePath", self._versions.data_path(""))
        is_latest_write = concat(lit(f"{WRITE_ID}="), WRITE_ID) == manifest["write"]
        return reader.parquet(
            *map(self._versions.data_path, manifest["folders"])
        ).select(
            *schema.names,
            *[when(is_latest_write, col(name)).alias(name) for name in remarks.names],
        )

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table with the given schema, replacing any existing table."""
        self._versions.publish(self.version + 1, self._empty(schema, partition_by))

    def create_if_missing(
        self, schema: StructType, partition_by: str | None = None
    ) -> None:
        """Create the table unless it exists."""
        if not self.exists():
            self.create(schema, partition_by)

    def replace(
        self, rows: DataFrame, partition_by: str | None = None, **notes: Any
    ) -> None:
        """Overwrite the data, schema and partitioning. Partition values must not be null."""
        self._write(self.version, self._empty(rows.schema, partition_by), rows, notes)

    def reload(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the data, preserving the schema."""
        rows = self._conform(rows).select(self.schema.names)
        self.replace(rows, self._pointer()["partition_by"], **notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows, preserving the schema."""
        self._write(self.version, self._pointer(), self._conform(rows), notes)

    def upsert(
        self,
        rows: DataFrame,
        keys: list[str],
        clear: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Delete existing rows whose key appears in ``rows`` or ``clear``, and insert ``rows``.

        Key matching is null-safe. If the partition column is one of the keys, only the affected
        partitions are read and rewritten. Otherwise the whole table is rewritten.
        """
        version = self.version
        manifest = self._pointer()
        existing_df = self.read()
        partition_col = manifest["partition_by"]
        with Scratch(self.folder.spark) as scratch:
            rows = scratch.keep(self._conform(rows))
            delete_keys_df = union_all(
                [df.select(keys) for df in (rows, clear) if df is not None]
            )
            if partition_col in keys:
                affected_partitions = [
                    value
                    for (value,) in delete_keys_df.select(partition_col)
                    .distinct()
                    .collect()
                ]
                existing_df = existing_df.filter(
                    col(partition_col).isin(affected_partitions)
                )
                unaffected_folders = self._other_folders(manifest, affected_partitions)
            else:
                unaffected_folders = []
            join_condition = null_safe_join_condition("stored", "gone", keys)
            delete_keys_df = broadcast_or_merge(delete_keys_df)
            retained_df = existing_df.alias("stored").join(
                delete_keys_df.alias("gone"), join_condition, "left_anti"
            )
            rows = union_all([retained_df, rows])
            rows = (
                rows.hint("rebalance", partition_col) if partition_col in keys else rows
            )
            self._write(
                version, manifest | {"folders": unaffected_folders}, rows, notes
            )

    def upsert_with(
        self,
        rows: DataFrame,
        keys: list[str],
        merge_fn: Callable[[DataFrame, DataFrame, Shards], DataFrame],
        **notes: Any,
    ) -> None:
        """Upsert with a custom merge function. The table must be partitioned by an integer column.

        ``merge_fn`` receives the existing rows of the affected partitions, the incoming ``rows``,
        and shards on ``keys`` sized for both. It returns the full new contents of those partitions.
        ``rows`` is evaluated twice, so it must be deterministic.
        """
        version = self.version
        manifest = self._pointer()
        existing_df = self.read()
        partition_col = manifest["partition_by"]
        row_counts = Counter(dict(rows.groupBy(partition_col).count().collect()))
        existing_df = existing_df.filter(col(partition_col).isin(list(row_counts)))
        row_counts.update(dict(existing_df.groupBy(partition_col).count().collect()))
        merged_df = self._conform(
            merge_fn(existing_df, rows, Shards(partition_col, keys, row_counts))
        )
        base_manifest = manifest | {
            "folders": self._other_folders(manifest, row_counts)
        }
        self._write(version, base_manifest, merged_df.select(self.schema.names), notes)

    def compact(self) -> None:
        """Rewrite the current snapshot in a single write, for example after many small appends."""
        self._write(self.version, self._pointer() | {"folders": []}, self.read(), {})

    def data_folders(self) -> list[str]:
        """Return the paths of the Parquet folders in the current snapshot."""
        return list(map(self._versions.data_path, self._pointer()["folders"]))

    def unused_folders(self) -> list[str]:
        """List folders from superseded or failed writes, safe to delete once no job uses them."""
        active_folders = self._pointer()["folders"]
        active_writes = {path.partition("/")[0] for path in active_folders}
        unused = []
        for name in self._versions.data_names():
            unused += (
                set(self._partitions(name)) - set(active_folders)
                if name in active_writes
                else [name]
            )
        return sorted(map(self._versions.data_path, unused))

    def _pointer(self) -> dict[str, Any]:
        if not self.exists():
            raise FileNotFoundError(f"No table is stored at {self.folder.path}")
        return self._versions.read(self.version)

    def _empty(self, schema: StructType, partition_by: str | None) -> dict[str, Any]:
        layout = {"schema": schema.jsonValue(), "partition_by": partition_by}
        return layout | {"write": "", "folders": [], "notes": {}}

    def _conform(self, rows: DataFrame) -> DataFrame:
        schema = self.schema
        if missing := sorted(set(schema.names) - set(rows.columns)):
            raise ValueError(f"Rows for {self.folder.path} lack the columns {missing}")
        return rows.withColumns(
            {field.name: col(field.name).cast(field.dataType) for field in schema}
        )

    def _other_folders(
        self, manifest: dict[str, Any], affected_partitions: Iterable[Any]
    ) -> list[str]:
        affected_suffixes = tuple(
            f"/{manifest['partition_by']}={value}" for value in affected_partitions
        )
        return [
            path for path in manifest["folders"] if not path.endswith(affected_suffixes)
        ]

    def _partitions(self, write_name: str) -> list[str]:
        return [
            f"{write_name}/{partition}"
            for partition in (self.folder / f"data/{write_name}").names("*=*")
        ]

    def _write(
        self,
        version: int,
        base_manifest: dict[str, Any],
        rows: DataFrame,
        notes: dict[str, Any],
    ) -> None:
        """Commit ``rows`` on top of ``base_manifest``. Fails if another writer committed first."""
        write_name = self._versions.new_data_name()
        partition_col = base_manifest["partition_by"]
        rows.write.parquet(
            self._versions.data_path(write_name), partitionBy=partition_col
        )
        folders = base_manifest["folders"] + (
            self._partitions(write_name) if partition_col else [write_name]
        )
        changes = {
            "write": write_name,
            "folders": folders,
            "notes": base_manifest["notes"] | notes,
        }
        self._versions.publish(version + 1, base_manifest | changes)
