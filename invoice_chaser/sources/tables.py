"""Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old rows before the new ones are durable. Instead, every write
goes to a new `load=` folder, and a small versioned manifest, written last, lists the folders that make
up the table. As a result, a failed job changes nothing, a job can read the table it overwrites, and a
DataFrame keeps the snapshot it was created from even after a partition is replaced.

Overwrites never delete files. Dropping a partition deletes only folders written by the same `Table`
instance; `unused_folders` lists those orphaned by earlier runs for cleanup. Concurrent writers are
not supported.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.schemas import column_names
from invoice_chaser.sources.folders import Folder

log = logging.getLogger(__name__)

FoldersByDay = dict[date, list[str]]

# Job-defined JSON metadata, committed atomically with the table's data.
ManifestMetadata = Mapping[str, Any]

# A partition is compacted when appends leave it with more folders than this.
MAX_FOLDERS_PER_DAY = 32

# For writing wide rows without a shuffle. Each task buffers one row group per date, so row groups are kept
# small. Unlike Snappy, zstd also compresses the hexadecimal IDs that make up most of a snapshot.
IN_PLACE_OPTIONS = {"parquet.block.size": str(16 * 2**20), "compression": "zstd"}


class _Manifest(NamedTuple):
    folders: FoldersByDay
    changes: dict[date, int]
    notes: ManifestMetadata


def new_load_id(prefix: str = "") -> str:
    """Generate a unique folder name for a write."""
    return f"load={prefix}{uuid.uuid4()}"


def merge_day_folders(*loads: FoldersByDay) -> FoldersByDay:
    """Merge the folder lists of several loads by partition date."""
    return {
        day: [folder for load in loads for folder in load.get(day, [])]
        for day in sorted(set(chain(*loads)))
    }


class Table:
    """A table stored as `load=<id>/<day_column>=<day>` folders, with a manifest that lists them by date."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day_column: str = "run_date"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = column_names(schema)
        self.day_column = day_column
        self._written_here: set[str] = set()
        self._known_change = 0

    def days(self) -> list[date]:
        """Return the table's partition dates in ascending order."""
        return sorted(self._manifest().folders)

    def last_change(self) -> int:
        """Return the latest table version, or 0 if there is none. Uses exponential search to avoid a directory listing."""
        version, step = self._known_change, 1
        while step:
            if self._manifests.has(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_change = version
        return version

    def changes(self) -> dict[date, int]:
        """Return the version that last wrote to each partition."""
        return self._manifest().changes

    def notes(self) -> ManifestMetadata:
        return self._manifest().notes

    def stage(
        self,
        rows: DataFrame,
        days: Sequence[date] = (),
        prefix: str = "",
        **options: str,
    ) -> FoldersByDay:
        """Write rows that stay invisible to readers until `commit`. The day column is optional if `days` has one date."""
        load = new_load_id(prefix)
        if len(days) == 1:
            single_day_writer = rows.select(*self.columns).write
            single_day_writer.options(**options).parquet(
                f"{self.path}/{load}/{self.day_column}={days[0]}"
            )
        else:
            partitioned_writer = rows.select(
                self.day_column, *self.columns
            ).write.partitionBy(self.day_column)
            partitioned_writer.options(**options).parquet(f"{self.path}/{load}")
        return self.staged(load)

    def staged(self, load: str) -> FoldersByDay:
        """Register and return the partition folders this run just wrote under `load`, a name from `new_load_id`."""
        folders = self._day_folders(load)
        self._written_here.update(*folders.values())
        return folders

    def commit(
        self,
        drop: Collection[date],
        add: FoldersByDay,
        notes: ManifestMetadata | None = None,
    ) -> None:
        """Atomically drop the `drop` partitions, add the `add` folders, and replace the metadata if `notes` is given."""
        version = self.last_change() + 1
        old_folders, partition_versions, old_metadata = self._manifest(version - 1)
        folders = merge_day_folders(
            {day: names for day, names in old_folders.items() if day not in drop}, add
        )
        content = {
            **{str(day): names for day, names in folders.items()},
            "changes": {
                str(day): version if day in add else partition_versions[day]
                for day in folders
            },
            "notes": old_metadata if notes is None else notes,
        }
        self._manifests.create_text(
            _manifest_name(version), json.dumps(content, indent=1)
        )
        log.info(
            "%s: change %d wrote %d day(s) and leaves %d",
            self.path,
            version,
            len(add),
            len(folders),
        )

    def drop_days(self, days: Collection[date]) -> None:
        """Drop the given date partitions, leaving the others unchanged."""
        dropped_folders = {
            folder
            for day, folders in self._manifest().folders.items()
            if day in days
            for folder in folders
        }
        if dropped_folders:
            self.commit(drop=days, add={})
        for folder in dropped_folders & self._written_here:
            Folder(self.spark, self.path).remove(folder)

    def unused_folders(self) -> list[str]:
        """Return folders orphaned by replaced, dropped or incomplete writes. Call only while no job is using the table."""
        referenced_folders = set(chain(*self._manifest().folders.values()))
        referenced_loads = {folder.partition("/")[0] for folder in referenced_folders}
        candidates = []
        for load in Folder(self.spark, self.path).names("load=*"):
            candidates += (
                chain(*self._day_folders(load).values())
                if load in referenced_loads
                else [load]
            )
        return [
            f"{self.path}/{folder}"
            for folder in candidates
            if folder not in referenced_folders
        ]

    def scan(self, folders: Iterable[str]) -> DataFrame:
        """Read the given table folders, whether or not they are committed."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self.spark.read.schema(f"{self.schema}, {self.day_column} date")
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(self.day_column, *self.columns)

    @cached_property
    def _manifests(self) -> Folder:
        return Folder(self.spark, f"{self.path}/_manifests")

    def _manifest(self, version: int | None = None) -> _Manifest:
        """Load the manifest for `version`, defaulting to the latest."""
        version = self.last_change() if version is None else version
        content = (
            json.loads(self._manifests.read_text(_manifest_name(version)))
            if version
            else {}
        )
        metadata = content.pop("notes", {})
        partition_versions = content.pop("changes", {})
        folders = {date.fromisoformat(day): names for day, names in content.items()}
        return _Manifest(
            folders,
            {day: partition_versions.get(str(day), 0) for day in folders},
            metadata,
        )

    def _day_folders(self, load: str) -> FoldersByDay:
        names = Folder(self.spark, f"{self.path}/{load}").names(f"{self.day_column}=*")
        return {
            date.fromisoformat(name.partition("=")[2]): [f"{load}/{name}"]
            for name in names
        }


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


class FullRefreshTable(Table):
    """A table that is always replaced in full."""

    def read(self) -> DataFrame:
        return self.scan(chain(*self._manifest().folders.values())).drop(
            self.day_column
        )

    def replace(self, day: date, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows`, using `day` as the load date, and return the stored rows."""
        self.commit(drop=self.days(), add=self.stage(rows, [day]))
        return self.read()


class DatePartitionedTable(Table):
    """A table partitioned by its day column, which comes first and is not part of `schema`.

    The replace methods return the written rows, read back from storage.
    """

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default. Filters on the day column also prune partitions."""
        folders_by_day = self._manifest().folders
        selected_days = folders_by_day if days is None else set(days)
        return self.scan(
            folder
            for day in sorted(selected_days)
            for folder in folders_by_day.get(day, [])
        )

    def replace_days(
        self,
        days: Sequence[date],
        rows: DataFrame,
        notes: ManifestMetadata | None = None,
    ) -> DataFrame:
        """Overwrite the `days` partitions with `rows`, which must all belong to them. Partitions with no rows are dropped."""
        self.commit(drop=days, add=self.stage(rows, days), notes=notes)
        return self.read(days)

    def replace_days_of(self, rows: DataFrame, in_place: bool = False) -> DataFrame:
        """Overwrite the partitions present in `rows`. `in_place` skips the shuffle but writes a file per task and date."""
        staged_folders = (
            self.stage(rows, **IN_PLACE_OPTIONS)
            if in_place
            else self.stage(self.balanced(rows))
        )
        self.commit(drop=staged_folders, add=staged_folders)
        return self.read(staged_folders)

    def append(
        self,
        rows: DataFrame,
        notes: ManifestMetadata | None = None,
        emptying: Collection[date] = (),
    ) -> None:
        """Truncate the `emptying` partitions and append `rows`, then compact any partition with too many folders."""
        self.append_staged(self.stage(self.balanced(rows)), notes, emptying)

    def append_staged(
        self,
        staged_folders: FoldersByDay,
        notes: ManifestMetadata | None = None,
        emptying: Collection[date] = (),
    ) -> None:
        """Like `append`, but for folders already staged under the table's path."""
        self.commit(drop=emptying, add=staged_folders, notes=notes)
        fragmented_days = [
            day
            for day, folders in self._manifest().folders.items()
            if len(folders) > MAX_FOLDERS_PER_DAY
        ]
        if fragmented_days:
            self.replace_days_of(self.read(fragmented_days))

    def balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by date, so small partitions get one file and large ones are split across tasks."""
        return rows.hint("rebalance", self.day_column)
