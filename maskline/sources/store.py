"""A store of versioned Parquet tables with atomic multi-table commits.

    <location>/<table>/store_version=<commit>-<suffix>/*.parquet
    <location>/_commits/<commit>.json

New rows are written to a new version folder, which stays in `_staged` until the commit. A small commit file lists
the folders that make up each table, so readers never see partial writes from a failed job. Spark's overwrite mode
cannot guarantee this because it deletes before it writes.

After a commit, a table's folder contains only its current versions, so external tools can read it directly.
Superseded versions are deleted if this run wrote them. Those from earlier runs are moved to `_replaced` and
listed by `unused_folders`. A store supports only one writer at a time.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from maskline.operators.ranking import first_row_per_group
from maskline.sources.files import SharedPath
from maskline.sources.scratch import (
    NO_SUCCESS_FILE,
    delete_owned_folder,
    move_owned_folder,
    allocate_owned_folder,
)

_VERSION_COLUMN = "store_version"
_STAGED, _REPLACED = "_staged", "_replaced"

# Tiered compaction: this many incremental writes are merged into one version, this many of those into one, and so on.
# This keeps a streaming table at a few dozen folders, with only logarithmic write amplification.
_VERSIONS_PER_MERGE = 32


class Store:
    """A snapshot of the tables at `location` as of the last commit, plus uncommitted changes made by this instance.

    `facts` holds small metadata values that are committed with the tables, such as the last assigned id.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.commit_no = self._find_last_commit()
        manifest = (
            json.loads(self._commit_file(self.commit_no).read_text())
            if self.commit_no
            else {}
        )
        self.facts: dict = manifest.get("facts", {})
        self._entries: dict[str, dict] = manifest.get("entries", {})
        self._staged: set[tuple[str, str]] = set()

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self._read(name, self._entry(name)["versions"])

    def read_document(self, name: str) -> dict:
        return json.loads(
            SharedPath(self.spark, f"{self.folders(name)[0]}/{name}.json").read_text()
        )

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> None:
        """Overwrite a table with `rows`, creating it if missing. `options` are passed to the Parquet writer."""
        self._write(name, rows, [], (), partition_by, options)

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `rows` to a table, creating it if missing."""
        self._add(name, rows, (), partition_by)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Insert `rows`, replacing existing rows with the same key. `rows` must be unique on `key`."""
        self._add(name, rows, key, partition_by)

    def replace_document(self, name: str, document: dict) -> None:
        """Create or overwrite a JSON document stored alongside the tables."""
        version = self._new_version(name)
        text = json.dumps(document, indent=2, ensure_ascii=False)
        SharedPath(
            self.spark, f"{self._folder(name, version)}/{name}.json"
        ).create_text(text)
        self._entries[name] = {"versions": [version]}

    def start_over(self) -> None:
        """Drop all existing tables and documents as of the next commit. `facts` is preserved."""
        self._entries = {}

    def commit(self, **facts) -> None:
        """Publish all changes atomically. Fails if another writer has committed since this store was opened."""
        commit_file = self._commit_file(self.commit_no + 1)
        if commit_file.exists():
            raise FileExistsError(f"Another writer has committed to {self.location}")
        for name, version in list(self._staged):
            staged_folder = self._folder(name, version)
            self._staged.remove((name, version))
            if version in self._versions(name):
                move_owned_folder(
                    self.spark, staged_folder, self._folder(name, version)
                )
            else:
                delete_owned_folder(self.spark, staged_folder)
        self.facts.update(facts)
        commit_file.create_text(
            json.dumps({"facts": self.facts, "entries": self._entries})
        )
        self.commit_no += 1
        for folder in self._unused_in(self.location):
            if not delete_owned_folder(self.spark, folder):
                SharedPath(self.spark, folder).move_to(
                    f"{self.location}/{_REPLACED}{folder[len(self.location) :]}"
                )

    def folders(self, name: str) -> list[str]:
        """Return the version folders of a table or document, for tools that read the files directly."""
        return [
            self._folder(name, version) for version in self._entry(name)["versions"]
        ]

    def has_folder(self, name: str) -> bool:
        """Return whether anything was ever written under `name`, committed or not."""
        return any(
            SharedPath(self.spark, f"{self.location}/{path}").exists()
            for path in (name, f"{_STAGED}/{name}")
        )

    def unused_folders(self) -> list[str]:
        """List version folders that were replaced, dropped or never committed. Call only while no job is writing."""
        roots = (
            self.location,
            f"{self.location}/{_STAGED}",
            f"{self.location}/{_REPLACED}",
        )
        return [folder for root in roots for folder in self._unused_in(root)]

    def _unused_in(self, root: str) -> list[str]:
        referenced_folders = {
            folder for name in self._entries for folder in self.folders(name)
        }
        existing_folders = (
            f"{root}/{name}/{child}"
            for name in SharedPath(self.spark, root).child_names()
            if not name.startswith("_")
            for child in SharedPath(self.spark, f"{root}/{name}").child_names()
            if child.startswith(f"{_VERSION_COLUMN}=")
        )
        return [
            folder for folder in existing_folders if folder not in referenced_folders
        ]

    def _read(self, name: str, versions: list[str]) -> DataFrame:
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        by_parent = groupby(
            (self._folder(name, version) for version in versions),
            lambda path: path.rpartition("/")[0],
        )
        dfs = (
            self.spark.read.schema(schema).option("basePath", base).parquet(*paths)
            for base, paths in by_parent
        )
        df = reduce(DataFrame.unionByName, dfs)
        if entry["key"] and len(versions) > 1:
            df = first_row_per_group(df, entry["key"], [F.desc(_VERSION_COLUMN)])
        return df.select(*schema.names)

    def _add(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str],
    ) -> None:
        write_count = tier_write_count = (
            self._entries.get(name, {}).get("additions", 0) + 1
        )
        self._write(name, rows, self._versions(name), key, partition_by, {})
        while tier_write_count % _VERSIONS_PER_MERGE == 0:
            versions = self._versions(name)
            retained_versions = versions[:-_VERSIONS_PER_MERGE]
            versions_to_compact = versions[-_VERSIONS_PER_MERGE:]
            self._write(
                name,
                self._read(name, versions_to_compact),
                retained_versions,
                key,
                partition_by,
                {},
            )
            tier_write_count //= _VERSIONS_PER_MERGE
        self._entries[name]["additions"] = write_count

    def _write(
        self,
        name: str,
        rows: DataFrame,
        prior_versions: list[str],
        key: Sequence[str],
        partition_by: Sequence[str],
        options: dict,
    ) -> None:
        if (
            prior_versions
            and rows.columns != StructType.fromJson(self._entry(name)["schema"]).names
        ):
            raise ValueError(
                f"The table {name!r} at {self.location} does not have the columns {rows.columns}"
            )
        version = self._new_version(name, len(prior_versions))
        writer = rows.write.options(**NO_SUCCESS_FILE, **options)
        writer.parquet(self._folder(name, version), partitionBy=list(partition_by))
        self._entries[name] = {
            "versions": [*prior_versions, version],
            "key": list(key),
            "schema": rows.schema.jsonValue(),
        }

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(
                f"Nothing named {name!r} has been stored at {self.location}"
            )
        return self._entries[name]

    def _versions(self, name: str) -> list[str]:
        return self._entries[name]["versions"] if name in self else []

    def _new_version(self, name: str, num_prior_versions: int = 0) -> str:
        """Stage a version whose name is unique across writers and sorts after the table's prior versions."""
        prefix = f"{_VERSION_COLUMN}={self.commit_no + 1:010d}-{num_prior_versions:03d}"
        version = allocate_owned_folder(
            f"{self.location}/{_STAGED}/{name}", prefix
        ).rpartition("=")[2]
        self._staged.add((name, version))
        return version

    def _folder(self, name: str, version: str) -> str:
        root = (
            f"{self.location}/{_STAGED}"
            if (name, version) in self._staged
            else self.location
        )
        return f"{root}/{name}/{_VERSION_COLUMN}={version}"

    def _commit_file(self, commit_no: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/_commits/{commit_no:010d}.json")

    def _find_last_commit(self) -> int:
        """Find the last commit by exponential search over the consecutive numbers, to avoid listing a large log."""
        last_commit, step = 0, 1
        while step:
            if self._commit_file(last_commit + step).exists():
                last_commit, step = last_commit + step, step * 2
            else:
                step //= 2
        return last_commit
