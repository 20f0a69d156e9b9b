"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Iterative jobs cut their lineage by writing each step there as Parquet. A written step outlives
any executor, can be read column by column, and has a measured size on which joins are planned.

Every table lies in a uniquely named folder that this process made. That folder is removed when
its :func:`scratch_scope` ends, or else when the process exits. Nothing else is ever removed.
"""

from __future__ import annotations

import atexit
import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from idweave.sources.folders import MARKER_OPTION, join_path, hadoop_path

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Writes a DataFrame as a named step and returns a DataFrame that reads it back.
Store = Callable[[DataFrame, str], DataFrame]


class _ScratchFolder:
    """A uniquely named subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession, shared_dir: str):
        self._path = join_path(shared_dir, f"idweave-{uuid4().hex}")
        self._system, self._location = hadoop_path(spark, self._path)
        self._tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

    def new_path(self, name: str) -> str:
        return join_path(self._path, f"{name}-{uuid4().hex}")

    def store(self, frame: DataFrame, name: str) -> DataFrame:
        path = self.new_path(name)
        frame.write.option(MARKER_OPTION, False).parquet(path)
        table = frame.sparkSession.read.schema(frame.schema).parquet(path)
        self._tables[table] = path.removeprefix(self._path)
        return table

    def discard(self, table: DataFrame) -> None:
        if table in self._tables:
            self.remove(self._tables.pop(table))

    def remove(self, subpath: str = "") -> None:
        """Delete the directory or a subpath. Failures are ignored because leftover files are harmless."""
        with suppress(Py4JError, OSError):
            self._system.delete(self._location.suffix(subpath), True)


_scope_folder: ContextVar[_ScratchFolder | None] = ContextVar(
    "scope_folder", default=None
)
_process_folders: dict[str, _ScratchFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def _current_folder(spark: SparkSession) -> _ScratchFolder:
    if scoped := _scope_folder.get():
        return scoped
    shared_dir = shared_folder(spark)
    if shared_dir not in _process_folders:
        if hadoop_path(spark, shared_dir)[
            0
        ].getScheme() == "file" and not spark.sparkContext.master.startswith("local"):
            log.warning(
                "%s is on a local file system; every executor must have it mounted at that path",
                shared_dir,
            )
        _process_folders[shared_dir] = _ScratchFolder(spark, shared_dir)
        atexit.register(_process_folders[shared_dir].remove)
    return _process_folders[shared_dir]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in scratch space."""
    return _current_folder(spark).new_path(name)


def materialize(frame: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once."""
    return _current_folder(frame.sparkSession).store(frame, name)


def discard(table: DataFrame) -> None:
    """Delete a table materialized in the current scope. This is a no-op for any other DataFrame."""
    _current_folder(table.sparkSession).discard(table)


def replace_materialized(previous: DataFrame, frame: DataFrame, name: str) -> DataFrame:
    """Materialize the next iteration's state and :func:`discard` the previous one."""
    table = materialize(frame, name)
    discard(previous)
    return table


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Store]:
    """Open a scope whose scratch tables are deleted on exit.

    Yields a store that writes to the enclosing scope, for results that must outlive the block.
    """
    enclosing = _current_folder(spark)
    folder = _ScratchFolder(spark, shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield enclosing.store
    finally:
        _scope_folder.reset(token)
        folder.remove()
