"""Feature expressions shared by the machine learning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.identifiers import ColumnOrName, as_column


def log_bucket(count: ColumnOrName) -> Column:
    """Bucket a count on a log scale. Counts 0 to 3 get their own buckets, then each doubling adds two buckets."""
    return F.floor(2 * F.log2(as_column(count) + 1)).cast("int")


def token(name: str, *values: ColumnOrName) -> Column:
    """Encode a categorical feature as a string token. Multiple values produce a feature cross."""
    return F.concat_ws("|", F.lit(name), *values)
