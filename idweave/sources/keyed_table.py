"""A merge-on-read Parquet table that accepts upserts and deletes as numbered batches.

Each batch writes only its changed rows, to its own directory, so write cost scales with the size
of the change. Readers merge the changes into the latest full snapshot, and the table is compacted
into a new snapshot when they grow too numerous or too large. A batch is committed once its write completes.
The directory name holds the batch ID and a fingerprint of its inputs, which makes writes idempotent:
a replayed batch is skipped, and any other is applied or rejected but never silently dropped.
The table's owner is responsible for expiring superseded directories.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.errors import BatchConflict
from idweave.sources.folders import (
    join_path,
    is_write_complete,
    list_names,
    write_table,
)
from idweave.sources.progress import row_to_json, rows_fingerprint
from idweave.sources.scratch import scratch_scope
from idweave.sources.sizes import fits_broadcast, input_bytes

DELETED = "is_deleted"

# For the same batch ID, the snapshot sorts after the changes it includes.
_FOLDER_NAME = re.compile(r"(\d{12})-(changes|snapshot)-(\w+)")


class _VersionFolder(NamedTuple):
    batch: int
    kind: str
    fingerprint: str
    path: str


class KeyedTable:
    """A table with ``keys`` as its unique, non-null primary key. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return next((version.batch for version in self._folders()), -1)

    def has_batch(self, batch_id: int, fingerprint: str) -> bool:
        """Return whether this exact batch was applied. Raise :class:`BatchConflict` if not and its ID is stale."""
        if batch_id > self.last_batch():
            return False
        applied = next(self._folders(lambda version: version.batch == batch_id), None)
        if applied is None:
            raise BatchConflict(
                f"{self.folder} is past batch {batch_id} and never had it; give the work a new number"
            )
        if applied.fingerprint != fingerprint:
            raise BatchConflict(
                f"{self.folder} has a batch {batch_id} with other content; give the work a new number"
            )
        return True

    def read(self, as_of: int | None = None) -> DataFrame | None:
        """Read the table as of batch ``as_of`` (default: latest). Return ``None`` before the first batch."""
        layers = self._layers(as_of)
        if not layers:
            return None
        snapshot, *changes = map(self.spark.read.parquet, layers)
        return self._overlaid(snapshot, self._latest(changes)) if changes else snapshot

    def read_with_earlier(self, as_of: int, column: str, alias: str) -> DataFrame:
        """Return the current keys and ``column``, plus its value as of batch ``as_of`` (or null) as ``alias``.

        Unless a snapshot was written since, the previous rows are joined only to the later changes, in one shuffle.
        """
        layers = self._layers()
        base_layers = self._layers(as_of)
        previous = self.read(as_of).select(*self.keys, F.col(column).alias(alias))
        if layers == base_layers or layers[0] != base_layers[0]:
            return (
                self.read().select(*self.keys, column).join(previous, self.keys, "left")
            )
        changes = self._latest(
            [self.spark.read.parquet(layer) for layer in layers[len(base_layers) :]]
        )
        joined = previous.join(
            changes.select(*self.keys, column, DELETED), self.keys, "full"
        )
        latest = F.when(F.col(DELETED).isNull(), F.col(alias)).otherwise(F.col(column))
        return joined.filter(~F.col(DELETED).eqNullSafe(True)).select(
            *self.keys, latest.alias(column), alias
        )

    def changes(self, batch_id: int) -> DataFrame:
        """Return a batch's change data feed, including ``is_deleted``, for downstream systems."""
        *_, earliest = self._folders(lambda version: version.batch == batch_id)
        return _with_deleted_flag(self.spark.read.parquet(earliest.path))

    def apply(
        self, batch_id: int, changes: DataFrame, fingerprint: str | None = None
    ) -> None:
        """Upsert ``changes`` (one row per key), unless the batch was already applied; see :meth:`has_batch`.

        Rows where ``is_deleted`` is true delete their key instead. The fingerprint defaults to a hash of the rows.
        """
        fingerprint = fingerprint or rows_fingerprint(changes)
        if self.has_batch(batch_id, fingerprint):
            return
        if self.last_batch() < 0:
            write_table(
                self._overlaid(None, changes),
                self._path(batch_id, "snapshot", fingerprint),
            )
            return
        write_table(
            _with_deleted_flag(changes), self._path(batch_id, "changes", fingerprint)
        )
        if self._is_snapshot_due():
            write_table(self.read(), self._path(batch_id, "snapshot", fingerprint))

    def derive(
        self,
        fingerprint: str,
        base_id: int,
        to_changes: Callable[[DataFrame | None], DataFrame],
    ) -> int:
        """Apply the changes ``to_changes`` computes from batch ``base_id`` (-1: empty) on top of that version.

        Returns the resulting batch ID. ``fingerprint`` must cover everything the result depends on.
        An existing batch with that fingerprint is reused; otherwise the next batch is written.
        """
        for version in self._folders(
            lambda version: version.fingerprint == fingerprint
        ):
            return version.batch
        last_id = self.last_batch()
        df = self.read(base_id)
        with scratch_scope(self.spark):
            changes = to_changes(df)
            self.apply(
                last_id + 1,
                (
                    changes
                    if base_id == last_id
                    else self._towards(self._overlaid(df, changes))
                ),
                fingerprint,
            )
        return last_id + 1

    def restore(self, batch_id: int) -> None:
        """Roll the table back to ``batch_id`` by writing a new batch, unless it is already the latest."""
        if batch_id != (last_id := self.last_batch()):
            fingerprint = next(
                self._folders(lambda version: version.batch == batch_id)
            ).fingerprint
            self.apply(last_id + 1, self._towards(self.read(batch_id)), fingerprint)

    def _overlaid(self, df: DataFrame | None, changes: DataFrame) -> DataFrame:
        upserts = _with_deleted_flag(changes).filter(~F.col(DELETED)).drop(DELETED)
        if df is None:
            return upserts
        return upserts.select(df.columns).unionByName(
            df.join(changes.select(self.keys), self.keys, "left_anti")
        )

    def _towards(self, target: DataFrame) -> DataFrame:
        """Compute the upserts and deletes that turn the current table into ``target``."""
        row_hash = F.sha2(row_to_json(target), 256)
        current = self.read().select(*self.keys, row_hash.alias("held_digest"))
        joined = target.withColumn("wanted_digest", row_hash).join(
            current, self.keys, "full"
        )
        changed = joined.filter("wanted_digest IS DISTINCT FROM held_digest")
        return changed.select(*target.columns, F.isnull("wanted_digest").alias(DELETED))

    def _is_snapshot_due(self) -> bool:
        """Return whether the changes are numerous or large enough that compaction is cheaper than merge-on-read."""
        snapshot, *changes = self._layers()
        if len(changes) >= self.snapshot_every:
            return True
        delta_df = self.spark.read.parquet(*changes)
        return not fits_broadcast(delta_df) and input_bytes(delta_df) >= input_bytes(
            self.spark.read.parquet(snapshot)
        )

    def _path(self, batch_id: int, kind: str, fingerprint: str) -> str:
        name = f"{batch_id:012d}-{kind}-{fingerprint}"
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"a batch needs a number from 0 to 10^12 - 1 and a one-word fingerprint, not {name}"
            )
        return join_path(self.folder, name)

    def _folders(
        self, predicate: Callable[[_VersionFolder], bool] = bool
    ) -> Iterator[_VersionFolder]:
        """Yield the committed version directories that match ``predicate``, newest first."""
        for match in filter(
            None,
            map(_FOLDER_NAME.fullmatch, reversed(list_names(self.spark, self.folder))),
        ):
            version = _VersionFolder(
                int(match[1]), match[2], match[3], join_path(self.folder, match[0])
            )
            if predicate(version) and is_write_complete(self.spark, version.path):
                yield version

    def _layers(self, as_of: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and its subsequent changes, oldest first."""
        layers = []
        for version in self._folders(
            lambda version: as_of is None or version.batch <= as_of
        ):
            layers.append(version.path)
            if version.kind == "snapshot":
                return layers[::-1]
        if layers:
            raise FileNotFoundError(
                f"{self.folder} has changes but no snapshot to apply them to"
            )
        return []

    def _latest(self, changes: list[DataFrame]) -> DataFrame:
        """Return the latest change for each key."""
        if len(changes) == 1:
            return changes[0]
        value_columns = [name for name in changes[0].columns if name not in self.keys]
        ordered = (
            df.withColumn("layer", F.lit(index)) for index, df in enumerate(changes)
        )
        return (
            reduce(DataFrame.unionByName, ordered)
            .groupBy(self.keys)
            .agg(F.max_by(F.struct(*value_columns), "layer").alias("row"))
            .select(*self.keys, "row.*")
        )


def _with_deleted_flag(changes: DataFrame) -> DataFrame:
    return (
        changes
        if DELETED in changes.columns
        else changes.withColumn(DELETED, F.lit(False))
    )
