"""Directory operations on any file system Spark supports: HDFS, an object store or a local disk."""

from __future__ import annotations

import time
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def join_path(directory: str, *names: str) -> str:
    """Join ``names`` onto a directory path."""
    return "/".join([str(directory).rstrip("/"), *names])


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jvm_path))


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    fs, marker = hadoop_path(spark, join_path(directory, SUCCESS_MARKER))
    return fs.exists(marker)


def publish(spark: SparkSession, directory: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a hidden staging directory, then rename it to ``directory`` on success.

    If the write fails, existing data is left untouched. Otherwise the old data moves to a sibling backup,
    ``.<name>.replaced-<time>-<id>``, which Spark's readers ignore. The owner is responsible for expiring backups.
    """
    fs, target = hadoop_path(spark, directory)
    parent = fs.makeQualified(target).getParent().toString()
    run_id = f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid4().hex}"
    staging, backup = (
        hadoop_path(spark, join_path(parent, f".{target.getName()}.{state}-{run_id}"))[
            1
        ]
        for state in ("staging", "replaced")
    )
    try:
        write(staging.toString())
    except Exception:
        fs.delete(staging, True)
        raise
    if fs.exists(target) and not fs.rename(target, backup):
        raise OSError(f"cannot set {directory} aside; the new content is in {staging}")
    if not fs.rename(staging, target):
        raise OSError(
            f"cannot publish {staging} as {directory}; any earlier content is in {backup}"
        )


def write_table(df: DataFrame, directory: str) -> DataFrame:
    """:func:`publish` a Parquet table with a success marker, and return a DataFrame that reads it back."""
    publish(df.sparkSession, directory, df.write.option(MARKER_OPTION, True).parquet)
    return df.sparkSession.read.schema(df.schema).parquet(str(directory))
