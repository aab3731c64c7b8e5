"""A versioned table partitioned by year, with support for overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64

from staycast.sources.files import SharedPath
from staycast.sources.versions import (
    committed_versions,
    current_version,
    new_version,
    open_version,
)


@dataclass(frozen=True)
class YearlyTable:
    """A Parquet table partitioned by non-null `yr`. Each commit maps every year to its version."""

    spark: SparkSession
    root: str

    def exists(self) -> bool:
        return bool(self.notes())

    def notes(self) -> dict[str, Any]:
        """Return the accumulated commit metadata, or an empty dict if there are no commits."""
        return next(
            (version.notes for version in committed_versions(self.spark, self.root)), {}
        )

    def read(self) -> DataFrame:
        """Read all partitions as of the latest commit."""
        current = current_version(self.spark, self.root)
        version_by_year = current.notes["years"]
        dfs = [current.read("rows")]
        for version_name in sorted(set(version_by_year.values()) - {current.name}):
            years = [
                int(year)
                for year, name in version_by_year.items()
                if name == version_name
            ]
            version_df = open_version(self.spark, self.root, version_name).read("rows")
            dfs.append(version_df.filter(col("yr").isin(years)))
        return reduce(DataFrame.unionByName, dfs)

    def replace_years(
        self,
        rows: DataFrame,
        years: Collection[int] = (),
        subfolders: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Atomically overwrite the partitions present in `rows` and drop any others in `years`."""
        notes = {"years": {}, **self.notes(), **notes}
        version_by_year = {
            year: name
            for year, name in notes["years"].items()
            if int(year) not in years
        }
        with new_version(self.spark, self.root) as version:
            version.write("rows", rows, ["yr", *subfolders])
            for folder in SharedPath(self.spark, version.path("rows")).children():
                if folder.startswith("yr="):
                    version_by_year[folder.removeprefix("yr=")] = version.name
            version.notes.update(
                notes,
                years=version_by_year,
                builds_on=sorted(set(version_by_year.values())),
            )

    def rewrite_years(
        self, years: Sequence[int], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the given partitions and overwrite them. No-op if `years` is empty."""
        if years:
            self.replace_years(
                transform(self.read().filter(col("yr").isin(years))), years
            )

    def follow(self, source: Any, rows: DataFrame) -> None:
        """Sync the table to `rows`, unless it was last built from the same `source`.

        `source` identifies everything `rows` depends on, such as input file fingerprints.
        """
        if not self.exists() or self.notes().get("source") != source:
            self.become(rows, source=source)

    def become(self, rows: DataFrame, **notes: Any) -> None:
        """Sync the table to `rows`, overwriting only the partitions whose checksums differ."""
        if not self.exists():
            self.replace_years(rows, **notes)
            return
        checksum_diff = _partition_checksums(rows) ^ _partition_checksums(
            self.read().select(*rows.columns)
        )
        years = list({year for year, *_ in checksum_diff})
        if years or notes:
            self.replace_years(rows.filter(col("yr").isin(years)), years, **notes)


def _partition_checksums(rows: DataFrame) -> set[tuple]:
    # xxhash64 skips nulls. JSON includes field names, so it detects values moving between columns.
    row_hash = xxhash64(struct("*"), to_json(struct("*"))).cast("decimal(28)")
    return set(rows.groupBy("yr").agg(count("*"), F.sum(row_hash)).collect())
