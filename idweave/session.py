"""Spark session setup for the CLI. The library itself works with any session passed to it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs repeat their stages, and have more of them than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Applied only if not already set, so the cluster's own settings take precedence.
_DEFAULT_CONFIG = {
    # Ad-hoc SQL bypasses the library's own skew handling.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when the runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one, with ``settings`` overriding the defaults."""
    spark = (
        SparkSession.builder.appName("idweave")
        .config(map={**_STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
