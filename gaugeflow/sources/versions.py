"""Versioned output folders: each write adds a version instead of overwriting data.

A version's tables are stored in ``<root>/<table>/version=<name>`` and become visible only once the
commit marker ``<root>/_commits/<name>`` exists. Multi-table writes are therefore atomic, failed
attempts stay invisible, and readers see the previous result until the new one is committed.
A folder supports only one writer at a time.

Before each commit marker, a notice file is written, named after the number of previous commits.
Checking for that file detects a stale cached listing, so a long-running stream does not need to
list its commit history repeatedly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.sources import storage


@dataclass(frozen=True)
class Version:
    """Identifies one write. ``tag`` is writer-defined metadata stored in the version name."""

    number: int
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return f"v{self.number:012d}_{self.attempt}_{self.tag}"

    @classmethod
    def from_name(cls, name: str) -> Version:
        number, attempt, tag = name.removeprefix("v").split("_", 2)
        return cls(int(number), attempt, tag)


class VersionedFolder:
    """Tables under one root that are written together and committed atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._known: list[Version] | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        if self._known is None or storage.exists(self.spark, self._next_notice):
            names = storage.list_names(self.spark, self._commits)
            self._known = list(map(Version.from_name, names))
        return self._known

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no complete version")
        return versions[-1]

    def next_number(self) -> int:
        versions = self.versions()
        return versions[-1].number + 1 if versions else 0

    def path(self, table: str, version: Version) -> str:
        return f"{self.root}/{table}/version={version.name}"

    @contextmanager
    def new_version(
        self, number: int | None = None, tag: str = ""
    ) -> Iterator[Version]:
        """Yield a new version to write tables to, and commit it if the block succeeds."""
        number = self.next_number() if number is None else number
        version = Version(number, uuid.uuid4().hex[:12], tag)
        yield version
        committed = self.versions()
        if committed and committed[-1].number >= number:
            raise RuntimeError(
                f"another writer has committed version {number} of {self.root}"
            )
        if not storage.exists(self.spark, self._next_notice):
            storage.write_json(self.spark, self._next_notice, {})
        storage.write_json(self.spark, f"{self._commits}/{version.name}", {})
        self._known = [*committed, version]

    def read(
        self, table: str, schema: StructType | str, versions: Sequence[Version]
    ) -> DataFrame:
        """Read the given ``versions`` of a Parquet table, appending a ``version`` name column."""
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
        if not versions:
            columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
            return (
                self.spark.range(0)
                .select(*columns, F.lit("").alias("version"))
                .limit(0)
            )
        return (
            self.spark.read.schema(StructType(list(fields)).add("version", "string"))
            .option("basePath", f"{self.root}/{table}")
            .parquet(*[self.path(table, version) for version in versions])
            .select(*[f.name for f in fields], "version")
        )

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    @property
    def _next_notice(self) -> str:
        return f"{self.root}/_notices/{len(self._known)}"


def get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version``."""
    latest_row = F.max_by(F.struct(*df.columns), "version").alias("newest")
    return df.groupBy(*keys).agg(latest_row).select("newest.*")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that is upserted by writing only the changed rows.

    A full snapshot is written every ``snapshot_every`` versions, which bounds the number of deltas
    a reader must merge. Snapshots are sorted by ``sorted_by``, a column that must be immutable for
    each key, so that filters on it can skip most row groups.
    """

    folder: VersionedFolder
    name: str
    schema: StructType | str
    keys: Sequence[str]
    snapshot_every: int = 50
    sorted_by: str | None = None
    _has_snapshot: dict[Version, bool] = field(
        default_factory=dict, init=False, compare=False
    )

    def read(self, predicate: str = "true") -> DataFrame:
        """Return the latest row for each key. ``predicate`` may only reference ``sorted_by``."""
        return self._merge(*self._live_versions(), predicate)

    def write_snapshot(self, df: DataFrame, version: Version) -> None:
        df = df.orderBy(self.sorted_by, *self.keys) if self.sorted_by else df
        df.write.parquet(self.folder.path(self.name, version))

    def write_changes(
        self, changes_df: DataFrame, version: Version, force_snapshot: bool = False
    ) -> DataFrame:
        """Write ``changes_df`` (at most one row per key) to ``version`` and read it back.

        The input is evaluated only once, as required for the output of a stateful micro-batch.
        """
        changes_df.write.parquet(self.folder.path(self._changes, version))
        base, deltas = self._live_versions()
        if force_snapshot or len(deltas) + 1 >= self.snapshot_every:
            self.write_snapshot(self._merge(base, [*deltas, version]), version)
        return self._merge([], [version])

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _live_versions(self) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot version, if any, and the delta versions after it."""
        versions = self.folder.versions()
        for index in reversed(range(len(versions))):
            version = versions[index]
            if version not in self._has_snapshot:
                path = self.folder.path(self.name, version)
                self._has_snapshot[version] = storage.exists(self.folder.spark, path)
            if self._has_snapshot[version]:
                return [version], versions[index + 1 :]
        return [], versions

    def _merge(
        self, base: list[Version], deltas: list[Version], predicate: str = "true"
    ) -> DataFrame:
        if not deltas:
            return (
                self.folder.read(self.name, self.schema, base)
                .filter(predicate)
                .drop("version")
            )
        changes_df = self.folder.read(self._changes, self.schema, deltas).filter(
            predicate
        )
        if len(deltas) > 1:
            changes_df = get_latest_rows(changes_df, self.keys)
        changes_df = changes_df.drop("version")
        if not base:
            return changes_df
        unchanged_df = self._merge(base, [], predicate).join(
            changes_df, list(self.keys), "left_anti"
        )
        return changes_df.unionByName(unchanged_df)
