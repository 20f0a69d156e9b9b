"""Read and validate the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from idweave.sources.folders import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(
    df: DataFrame,
    description: str,
    columns: Iterable[str],
    data_type: str | None = None,
) -> None:
    """Fail early, with a readable message, if columns are missing or not of the given type."""
    dtypes = dict(df.dtypes)
    errors = [
        f"{name} is {dtypes.get(name, 'missing')}"
        for name in columns
        if name not in dtypes or data_type not in (None, dtypes[name])
    ]
    if errors:
        expected = f" ({data_type} expected)" if data_type else ""
        raise ValueError(f"unusable {description}{expected}: {', '.join(errors)}")
