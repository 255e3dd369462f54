"""Versioned Parquet tables with atomic commits, for jobs that merge batches incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.plans.joins import with_join_hint
from spanwood.plans.scratch import SizedTable, materialize
from spanwood.sources import files

MAX_PATCHES = 8
MAX_SMALL_PARTS = 8
KEPT_VERSIONS = 20

Parts = dict[str, int]


class VersionedTable:
    """A table of immutable Parquet parts, with a manifest per version listing its active parts.

    A version is committed once its manifest exists, so readers never see a partial write, and parts
    orphaned by a failed attempt are ignored. Recommitting a version is a no-op, which makes batch
    replays idempotent. Version 0 is the initial snapshot, empty unless committed; later versions
    are consecutive. Concurrent writers are not supported.

    The last ``KEPT_VERSIONS`` versions stay readable. Parts referenced only by older versions are
    deleted by the instance that wrote them; ``outdated_parts`` lists those from earlier runs.

    An upserted row that fails the SQL predicate ``live`` is a tombstone and deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        live: str = "true",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.live = live
        self._written: dict[str, SizedTable] = {}
        self._last_listed: dict[str, int] = {}

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return files.exists(self.spark, self._listing_path(version))

    def latest(self) -> int:
        """Return the latest version, using exponential search to avoid listing a long history."""
        version, step = 0, 1
        while self.has(version + step):
            version, step = version + step, step * 2
        while step := step // 2:
            if self.has(version + step):
                version += step
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._patched(
            *self._parts(self.latest() if version is None else version)
        )

    def rows_written(self, version: int) -> int:
        """Sum the row counts of a version's parts. This is its exact size unless it has upserts."""
        return sum(sum(parts.values()) for parts in self._parts(version))

    def outdated_parts(self) -> list[str]:
        """List the part folders that no retained version references. Assumes no active writer."""
        latest = self.latest()
        retained = range(max(latest + 1 - KEPT_VERSIONS, 0), latest + 1)
        referenced = {
            name
            for version in retained
            for parts in self._parts(version)
            for name in parts
        }
        names = files.list_children(self.spark, f"{self.path}/parts")
        return [f"{self.path}/parts/{name}" for name in names if name not in referenced]

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``."""
        if not self.has(version):
            self._commit(version, self._write(rows, version), {})

    def append(self, rows: DataFrame, version: int) -> None:
        """Append ``rows`` to the contents of the previous version.

        Small parts are compacted once enough accumulate, so the part count stays logarithmic.
        """
        if self.has(version):
            return
        base, patches = self._parts(version - 1)
        small_parts = _select_parts_to_compact(base)
        if len(small_parts) >= MAX_SMALL_PARTS:
            base = {
                name: n_rows for name, n_rows in base.items() if name not in small_parts
            }
            base |= self._write(self._scan(small_parts), version)
        self._commit(version, base | self._write(rows, version), patches)

    def upsert(self, rows: DataFrame, version: int) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and return them.

        Rows are written as a patch, so the cost scales with the batch rather than the table.
        Patches are compacted into the base once they reach ``MAX_PATCHES`` or exceed its row count.
        """
        if self.has(version):
            return rows
        base, patches = self._parts(version - 1)
        patch = self._write(rows, version)
        if not base:
            self._commit(version, patch, {})
        elif len(patches) >= MAX_PATCHES or sum(patches.values()) > sum(base.values()):
            self.replace(self._patched(base, patches | patch), version)
        else:
            self._commit(version, base, patches | patch)
        return self._scan(patch)

    def _patched(self, base: Parts, patches: Parts) -> DataFrame:
        base_rows = self._scan(base).filter(self.live)
        if not patches:
            return base_rows
        patched_keys = with_join_hint(
            self._scan(patches).select(self.key), sum(patches.values())
        )
        unchanged = base_rows.join(patched_keys, self.key, "left_anti").select(
            base_rows.columns
        )
        return unchanged.unionByName(self._newest(patches).filter(self.live))

    def _newest(self, patches: Parts) -> DataFrame:
        """Return the latest row for each key across the patches."""
        scans = [self._scan([name]) for name in patches]
        if len(scans) == 1:
            return scans[0]
        indexed = (scan.withColumn("_patch", F.lit(i)) for i, scan in enumerate(scans))
        latest_row = F.max_by(F.struct(*scans[0].columns), "_patch").alias("_row")
        return (
            reduce(DataFrame.union, indexed)
            .groupBy(self.key)
            .agg(latest_row)
            .select("_row.*")
        )

    def _scan(self, names: Sequence[str] | Parts) -> DataFrame:
        paths = [f"{self.path}/parts/{name}" for name in names]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, rows: DataFrame, version: int) -> Parts:
        part = materialize(rows.to(self._scan([]).schema), keep_in=f"{self.path}/parts")
        if not part.rows:
            part.discard()
            return {}
        self._written[part.folder.name], self._last_listed[part.folder.name] = (
            part,
            version,
        )
        return {part.folder.name: part.rows}

    def _parts(self, version: int) -> tuple[Parts, Parts]:
        if self.has(version):
            manifest = files.read_json(self.spark, self._listing_path(version))
            return manifest["base"], manifest["patches"]
        if version:
            raise ValueError(f"{self.path} has no version {version}")
        return {}, {}

    def _commit(self, version: int, base: Parts, patches: Parts) -> None:
        manifest = {"base": base, "patches": patches}
        files.write_json(self.spark, self._listing_path(version), manifest)
        self._last_listed |= {
            name: version for name in base | patches if name in self._written
        }
        for name, last_used_version in list(self._last_listed.items()):
            if last_used_version <= version - KEPT_VERSIONS:
                self._written.pop(name).discard()
                del self._last_listed[name]

    def _listing_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


def _select_parts_to_compact(parts: Parts) -> list[str]:
    """Return the largest set of parts whose merged size is at least double that of each part."""
    names = sorted(parts, key=parts.get)
    while names and 2 * parts[names[-1]] > sum(map(parts.get, names)):
        names.pop()
    return names
