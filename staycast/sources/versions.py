"""Versioned job output with atomic commits.

Each run writes to a new numbered folder and creates `_commit.json` there last. Readers use the
latest committed version, so a rerun supersedes earlier output without deleting it, and a failed
run leaves the previous version current. Concurrent writers to one folder are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.sources.files import SharedPath
from staycast.sources.scratch import output_folder, read_parquet, write_parquet

_log = logging.getLogger(__name__)

_COMMIT_FILE = "_commit.json"
_VERSION_NAME = re.compile(r"v[0-9]{8}")


@dataclass
class Version:
    """The output of one run: named tables and their commit metadata (`notes`)."""

    spark: SparkSession
    root: str
    name: str
    schemas: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{self.name}/{relative_path}"

    def write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to this version and return a DataFrame backed by the written files."""
        self.schemas[table] = rows.schema.jsonValue()
        return write_parquet(rows, self.path(table), partition_by)

    def read(self, table: str) -> DataFrame:
        """Read a table with the schema it was written with."""
        return read_parquet(
            self.spark, self.path(table), StructType.fromJson(self.schemas[table])
        )


@contextmanager
def new_version(
    spark: SparkSession, output: str | None, after: Version | None = None
) -> Iterator[Version]:
    """Open the next version under `output`, and commit it if the block exits without an error.

    A writer can pass its previous commit as `after` to avoid listing the folder.
    """
    root = output_folder(spark, output)
    existing_names = [after.name] if after else version_names(spark, root)
    next_number = max((int(name[1:]) for name in existing_names), default=0) + 1
    version = Version(spark, root, f"v{next_number:08d}")
    yield version
    manifest = {"schemas": version.schemas, "notes": version.notes}
    SharedPath(spark, version.path(_COMMIT_FILE)).create_json(manifest)
    _log.info("committed %s/%s", root, version.name)


def publish_table(rows: DataFrame, output: str | None, table: str) -> DataFrame:
    """Commit a single table as the next version under `output`, and return the written table."""
    with new_version(rows.sparkSession, output) as version:
        return version.write(table, rows)


def version_names(spark: SparkSession, root: str) -> list[str]:
    """List the version folders under `root`, including uncommitted ones, oldest first."""
    return [
        name
        for name in SharedPath(spark, root).children()
        if _VERSION_NAME.fullmatch(name)
    ]


def open_version(spark: SparkSession, root: str, name: str) -> Version | None:
    """Return the named version, or None if it was never committed."""
    commit_path = SharedPath(spark, f"{root}/{name}/{_COMMIT_FILE}")
    return (
        Version(spark, root, name, **commit_path.read_json())
        if commit_path.exists()
        else None
    )


def committed_versions(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield the committed versions under `root`, newest first."""
    for name in reversed(version_names(spark, root)):
        if version := open_version(spark, root, name):
            yield version


def has_version(spark: SparkSession, root: str) -> bool:
    """Return whether a committed version exists under `root`."""
    return any(committed_versions(spark, root))


def current_version(spark: SparkSession, root: str) -> Version:
    """Return the latest committed version under `root`."""
    for version in committed_versions(spark, root):
        return version
    raise FileNotFoundError(f"no complete output under {root}")


def obsolete_versions(spark: SparkSession, root: str) -> list[str]:
    """List older version folders the current version does not reference, without deleting them."""
    current = current_version(spark, root)
    referenced_names = {
        *current.notes.get("builds_on", []),
        *current.notes.get("replays_from", []),
    }
    older_names = [name for name in version_names(spark, root) if name < current.name]
    return [f"{root}/{name}" for name in older_names if name not in referenced_names]
