"""Versioned Parquet tables with atomic multi-table commits.

A job writes new Parquet folders to a draft. They are invisible to readers until the draft is
published, which creates a small numbered manifest listing the folders of every table. Nothing is
overwritten or deleted, so a failed job leaves the published tables unchanged and earlier versions
remain readable.
"""

from __future__ import annotations

import dataclasses
import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waxledger.catalog import Catalog
from waxledger.operators.joins import anti_join_batch, bloom_join
from waxledger.operators.ranking import keep_latest
from waxledger.runtime.folder import Folder
from waxledger.runtime.scratch import new_scratch_path

# Number of patches in one tier that are compacted into a single patch in the next tier.
PATCHES_PER_FOLD = 8

# Parquet readers ignore files whose names start with an underscore.
_LABEL_PREFIX = "_LABEL-"


@dataclass(frozen=True)
class StoredTable:
    """Table storage metadata. ``patches`` hold the changes from ``n_merges`` merges on ``key``."""

    types: dict[str, str]
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    n_merges: int = 0

    def folders_added_to(self, old: StoredTable | None) -> list[str] | None:
        """Return the folders added since ``old``, or None unless the change was append-only."""
        if (
            old is None
            or self.patches != old.patches
            or not set(old.folders) <= set(self.folders)
        ):
            return None
        return self.folders[len(old.folders) :]


class Store:
    """Versioned tables under one root folder. Supports a single writer and lock-free readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._versions = Folder(spark, f"{root}/_versions")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Store:
        """Create an empty store in scratch space that lasts for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark, "store"))

    def latest_version(self) -> int:
        """Return the latest published version number, or 0 if there is none.

        Versions are consecutive, so a binary search avoids listing the many manifests that a
        streaming job creates.
        """

        def is_unpublished(version: int) -> bool:
            return not self._versions.has(f"{version}.json")

        upper_bound = next(2**n for n in count() if is_unpublished(2**n))
        return bisect_left(range(1, upper_bound), True, key=is_unpublished)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot of a published version, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._versions.read_text(f"{version}.json"))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, tables, manifest["marks"])

    def draft(self) -> Draft:
        """Start a draft of the next version from the latest snapshot."""
        return Draft(self.snapshot())

    def write_folder(self, table: str, df: DataFrame, prefix: str) -> str:
        """Write ``df`` to a new folder of the table and return its path relative to the root."""
        folder = f"{table}/{prefix}-{uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}", compression="zstd")
        return folder

    def has_folders(self, table: str) -> bool:
        """Return whether any job has started writing this table, published or not."""
        return Folder(self.spark, self.root).has(table)

    def label_folder(self, folder: str, prefix: str) -> None:
        """Add a marker file so that a fully written folder can also be looked up by ``prefix``."""
        Folder(self.spark, f"{self.root}/{folder}").write_new(
            f"{_LABEL_PREFIX}{prefix}", ""
        )

    def finished_folder(self, table: str, prefix: str) -> str | None:
        """Find a fully written folder of the table with this prefix, published or not."""
        parent = Folder(self.spark, f"{self.root}/{table}")
        for name in parent.names():
            marker = (
                "_SUCCESS"
                if name.startswith(f"{prefix}-")
                else f"{_LABEL_PREFIX}{prefix}"
            )
            if parent.has(f"{name}/{marker}"):
                return f"{table}/{name}"
        return None

    def read_folders(
        self, folders: Sequence[str], types: Mapping[str, str]
    ) -> DataFrame:
        """Read folders relative to the root, returning an empty DataFrame if none are given."""
        reader = self.spark.read.schema(
            ", ".join(f"`{c}` {dtype}" for c, dtype in types.items())
        )
        return reader.parquet(*[f"{self.root}/{folder}" for folder in folders])

    def record(self, snapshot: Snapshot) -> None:
        """Commit a version's manifest. Raises ``FileExistsError`` if another job already has."""
        tables = {
            name: dataclasses.asdict(table) for name, table in snapshot.tables.items()
        }
        manifest = json.dumps({"tables": tables, "marks": snapshot.marks}, indent=1)
        self._versions.write_new(f"{snapshot.version}.json", manifest)


@dataclass
class Snapshot:
    """One version of a store. ``marks`` are counters committed atomically with the tables."""

    store: Store
    version: int
    tables: dict[str, StoredTable]
    marks: dict[str, int]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table with its patches applied."""
        if name not in self:
            raise KeyError(
                f"no table {name!r} in version {self.version} of {self.store.root}"
            )
        table = self.tables[name]
        base_df = self.store.read_folders(table.folders, table.types)
        if not table.patches:
            return base_df
        latest_changes = self._latest_changes(table, table.patches)
        patch_keys = self.store.read_folders(table.patches, table.types).select(
            *table.key
        )
        unchanged_df = bloom_join(base_df, patch_keys, table.key, "left_anti").select(
            *table.types
        )
        return unchanged_df.union(
            latest_changes.filter("NOT deleted").select(*table.types)
        )

    def catalog(self) -> Catalog:
        """Return the catalog tables of this version."""
        return Catalog(self.read)

    def touched_since(
        self, earlier: Snapshot, name: str, key: Sequence[str]
    ) -> DataFrame | None:
        """Return the keys whose rows may have changed since ``earlier``, or None if unknown."""
        old, new = earlier.tables[name], self.tables[name]
        old_paths = {*old.folders, *old.patches}
        new_paths = {*new.folders, *new.patches}
        if not old_paths <= new_paths or (new.patches and {*new.key} != {*key}):
            return None
        return self.store.read_folders(sorted(new_paths - old_paths), new.types).select(
            *key
        )

    def appended_since(self, earlier: Snapshot, names: Iterable[str]) -> Snapshot:
        """Return a snapshot of only the rows appended to the given tables since ``earlier``.

        Raises ``ValueError`` if any of those tables has changed in another way.
        """
        tables = {}
        for name in names:
            folders = self.tables[name].folders_added_to(earlier.tables[name])
            if folders is None:
                raise ValueError(
                    f"table {name!r} was rewritten after version {earlier.version}"
                )
            tables[name] = StoredTable(self.tables[name].types, folders)
        return Snapshot(self.store, self.version, tables, self.marks)

    def _latest_changes(self, table: StoredTable, patches: Sequence[str]) -> DataFrame:
        patch_types = {**table.types, "deleted": "boolean", "patch_no": "int"}
        return keep_latest(
            self.store.read_folders(patches, patch_types), table.key, ["patch_no"]
        )


class Draft(Snapshot):
    """The next version of a store. Its writes are visible only to itself until it is published."""

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, base.version + 1, dict(base.tables), dict(base.marks)
        )
        self.base = base
        self._revisions: dict[str, tuple[StoredTable, StoredTable, DataFrame]] = {}

    @property
    def changed_tables(self) -> list[str]:
        return [
            name
            for name in [*self.tables]
            if self.tables[name] != self.base.tables.get(name)
        ]

    def appended_rows(self, name: str) -> DataFrame | None:
        """Return the rows this draft added to a published table, or None if not append-only."""
        table = self.tables[name]
        folders = table.folders_added_to(self.base.tables.get(name))
        return (
            None if folders is None else self.store.read_folders(folders, table.types)
        )

    def create(self, name: str, types: Mapping[str, str]) -> None:
        """Create an empty table with the given column types if it does not exist."""
        self.tables.setdefault(name, StoredTable(dict(types)))

    def drop(self, name: str) -> None:
        """Drop a table from this version. Its files are retained for earlier versions."""
        del self.tables[name]

    def replace(
        self, name: str, df: DataFrame, resume_key: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows.

        Calls with the same ``resume_key`` must supply the same rows: if an earlier run finished
        writing them, its output is reused instead of being recomputed.
        """
        df = self._fit(name, df)
        existing_folder = resume_key and self.store.finished_folder(name, resume_key)
        folder = existing_folder or self.store.write_folder(
            name, df, resume_key or "all"
        )
        self.tables[name] = StoredTable(self.tables[name].types, [folder])
        return self.read(name)

    def set_resume_key(self, name: str, resume_key: str) -> None:
        """Set the ``resume_key`` of a just-replaced table when it was unknown at write time."""
        [folder] = self.tables[name].folders
        self.store.label_folder(folder, resume_key)

    def revise(self, name: str, df: DataFrame, changed_keys: DataFrame) -> None:
        """Replace a table whose inserts, updates and deletes are limited to ``changed_keys``."""
        old = self.tables[name]
        self.replace(name, df)
        self._revisions[name] = (old, self.tables[name], changed_keys)

    def touched_since(
        self, earlier: Snapshot, name: str, key: Sequence[str]
    ) -> DataFrame | None:
        old, new, changed_keys = self._revisions.get(name, (None, None, None))
        if (old, new) == (earlier.tables[name], self.tables[name]):
            return changed_keys
        return super().touched_since(earlier, name, key)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return only the newly stored rows."""
        df = self._fit(name, df)
        if self.tables[name].patches:
            self.compact(name)
        table = self.tables[name]
        folder = self.store.write_folder(name, df, "added")
        self.tables[name] = dataclasses.replace(table, folders=[*table.folders, folder])
        return self.store.read_folders([folder], table.types)

    def append_new(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert only the rows whose key is not in the table yet, making the write idempotent."""
        self.create(name, dict(df.dtypes))
        new_rows = anti_join_batch(df, self.read(name), key)
        if self.tables[name].patches:
            self.merge(name, new_rows.withColumn("deleted", F.lit(False)), key)
        else:
            self.append(name, new_rows)

    def merge(self, name: str, changes: DataFrame, key: Sequence[str]) -> None:
        """Upsert one row per key, or delete the key where the ``deleted`` column is true.

        Uses merge-on-read: only the changes are written, so the cost scales with their size rather
        than the table's. Patches are compacted in tiers, so their count grows logarithmically with
        the number of merges. Only ``compact`` rewrites the table.
        """
        patch = self._fit(name, changes, extra=["deleted"])
        table = self.tables[name]
        n_merges = max(table.n_merges, len(table.patches)) + 1
        table = dataclasses.replace(table, key=list(key), n_merges=n_merges)
        numbered_patch = patch.withColumn("patch_no", F.lit(n_merges))
        patches = [
            *table.patches,
            self.store.write_folder(name, numbered_patch, "patch"),
        ]
        while n_merges % PATCHES_PER_FOLD == 0:
            compacted_patch = self._latest_changes(table, patches[-PATCHES_PER_FOLD:])
            patches[-PATCHES_PER_FOLD:] = [
                self.store.write_folder(name, compacted_patch, "patch")
            ]
            n_merges //= PATCHES_PER_FOLD
        self.tables[name] = dataclasses.replace(table, patches=patches)

    def compact(self, name: str) -> None:
        """Rewrite a table as one folder, with its patches applied."""
        folder = self.store.write_folder(name, self.read(name), "all")
        self.tables[name] = StoredTable(self.tables[name].types, [folder])

    def publish(self) -> Snapshot:
        """Commit all of the draft's tables atomically. An unchanged draft creates no version."""
        if (self.tables, self.marks) == (self.base.tables, self.base.marks):
            return self.base
        published = Snapshot(
            self.store, self.version, dict(self.tables), dict(self.marks)
        )
        self.store.record(published)
        return published

    def _fit(self, name: str, df: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
        """Validate and select the table's columns. A new table takes its schema from ``df``."""
        actual_types = {
            column: dtype for column, dtype in df.dtypes if column not in extra
        }
        self.create(name, actual_types)
        types = self.tables[name].types
        if any(actual_types.get(column) != dtype for column, dtype in types.items()):
            raise TypeError(
                f"table {name!r} has the columns {types}, but got {actual_types}"
            )
        return df.select(*types, *extra)
