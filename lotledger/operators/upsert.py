"""Merge-on-read upserts for Parquet, with write cost proportional to the changed rows.

Parquet files are immutable, and scattered updates would rewrite nearly every file of a table.
Each upsert is therefore appended as a numbered revision, and reads resolve each key to its
latest revision. Nothing is overwritten in place, so an interrupted write cannot lose existing data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lotledger.operators.joins import anti_join_stored
from lotledger.operators.picks import first_per_group
from lotledger.sources.warehouse import (
    Warehouse,
    clustered,
    null_safe_isin,
    partition_value,
)

REVISION = "revision"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as NAME_snapshots and NAME_changes.

    `partition` optionally names an integer column determined by the key. If set, revisions are
    partitioned by it, and reads join only the partitions that have changed since the snapshot.
    """

    warehouse: Warehouse
    name: str
    schema: StructType
    keys: Sequence[str]
    partition: str | None = None

    def last_revision(self) -> int:
        """Return the revision of the latest non-empty upsert, or 0 for an empty table."""
        snapshot_revisions, pending_revisions = self._state()
        return max(snapshot_revisions + pending_revisions, default=0)

    def rows(self) -> DataFrame:
        """Return the latest snapshot with all subsequent changes applied."""
        snapshot_revisions, pending_revisions = self._state()
        snapshot = self.warehouse.read_numbered(
            self._snapshots, self.schema, REVISION, snapshot_revisions
        )
        if not pending_revisions:
            return snapshot
        changes = self.warehouse.read_numbered(
            self._changes, self._numbered, REVISION, pending_revisions
        )
        latest = (
            changes
            if len(pending_revisions) == 1
            else first_per_group(changes, self.keys, [F.desc(REVISION)])
        )
        in_changed_partition = self._in_changed_partition(pending_revisions)
        unchanged = anti_join_stored(
            snapshot.filter(in_changed_partition), changes.select(*self.keys)
        )
        return unchanged.unionByName(
            snapshot.filter(~in_changed_partition)
        ).unionByName(latest.drop(REVISION))

    def upsert(self, changes: DataFrame, revision: int, arranged: bool = False) -> None:
        """Insert or replace rows by key. `changes` must have one row per key.

        Revisions increase from 1, and the latest may be retried. The table is compacted once pending
        changes exceed the snapshot in bytes, which keeps compaction cost proportional to the changes.
        Set `arranged` to skip the shuffle when `changes` is already clustered by the partition column.
        """
        snapshot_revisions, _ = self._state()
        table = self._changes if snapshot_revisions else self._snapshots
        self._append(table, changes.select(*self.schema.names), revision, arranged)
        snapshot_revisions, pending_revisions = self._state()
        size_of = self.warehouse.numbered_bytes
        if size_of(self._changes, REVISION, pending_revisions) > size_of(
            self._snapshots, REVISION, snapshot_revisions
        ):
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into a new snapshot, so reads skip the join and all earlier revisions."""
        _, pending_revisions = self._state()
        if pending_revisions:
            self._append(self._snapshots, self.rows(), pending_revisions[-1])

    def _append(
        self, table: str, df: DataFrame, revision: int, arranged: bool = False
    ) -> None:
        folder = f"{table}/{REVISION}={revision}"
        if self.partition is None:
            self.warehouse.append(table, df, REVISION, revision)
        elif not self.warehouse.has(folder):
            self.warehouse.add_folder(
                folder,
                df if arranged else clustered(df, self.partition),
                self.partition,
            )
            self.warehouse.create(table, self._numbered, REVISION, self.partition)

    def _in_changed_partition(self, revisions: Sequence[int]) -> Column:
        if self.partition is None:
            return F.lit(True)
        folders = [
            self.warehouse.children(f"{self._changes}/{REVISION}={revision}")
            for revision in revisions
        ]
        return null_safe_isin(
            self.partition,
            {partition_value(name) for names in folders for name in names},
        )

    @property
    def _numbered(self) -> StructType:
        return StructType([*self.schema, StructField(REVISION, IntegerType())])

    @property
    def _snapshots(self) -> str:
        return f"{self.name}_snapshots"

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _state(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot revision, if any, and the change revisions after it."""
        snapshot_revisions = self.warehouse.numbers(self._snapshots, REVISION)[-1:]
        base_rev = max(snapshot_revisions, default=0)
        return snapshot_revisions, [
            rev
            for rev in self.warehouse.numbers(self._changes, REVISION)
            if rev > base_rev
        ]
