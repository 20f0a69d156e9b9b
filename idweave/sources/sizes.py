"""Estimate a DataFrame's input size from Spark's file listing, without reading any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Catalyst tree patterns for plan nodes that can output more rows than they read.
_ROW_EXPANDING_PATTERNS = ("GENERATE", "INNER_LIKE_JOIN", "OUTER_JOIN")


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's input files, ignoring estimates for filters or aggregations.

    Spark treats an input of unknown size as larger than any threshold.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the input files of ``table`` bound its size and fit the session's broadcast threshold.

    Input size does not bound the output of a join or explode, so such a table must be materialized to qualify.
    """
    return input_bytes(
        table
    ) <= table.sparkSession._jconf.autoBroadcastJoinThreshold() and not _may_expand_rows(
        table
    )


def _may_expand_rows(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    tree_pattern = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    return any(
        plan.containsPattern(tree_pattern.withName(name))
        for name in _ROW_EXPANDING_PATTERNS
    )
