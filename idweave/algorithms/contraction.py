"""Simplify an edge list while preserving its connected components.

Uses partition-local stars with salted hubs, based on Park, Park, Myaeng and Kang, "PACC: Large scale
connected component computation on Hadoop and Spark" (2020).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from idweave.algorithms.edges import distinct_pairs
from idweave.kernels.groups import local_stars
from idweave.settings import max_task_rows
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize

STAR_SALTS = 1024


def split_stars(edges: DataFrame, num_salts: int = STAR_SALTS) -> DataFrame:
    """Split each star into at most ``num_salts`` stars, returning (child, root, salt, parent) per distinct pair.

    The larger endpoint of a pair is the child of the smaller. Within each (root, salt) group,
    the minimum child stays attached to the root and becomes the parent of the others.
    """
    return _reparent(
        materialize(distinct_pairs(edges).toDF("root", "child"), "stars"), num_salts
    )


def contract(edges: DataFrame, num_salts: int = STAR_SALTS) -> DataFrame:
    """Return distinct edges (src > dst) with the same connectivity, salted hubs and no increase in edge count."""
    return contract_locally(distinct_pairs(edges), num_salts).distinct()


def contract_locally(edges: DataFrame, num_salts: int = STAR_SALTS) -> DataFrame:
    """Contract edges within their current partitions, skipping the two deduplication shuffles of :func:`contract`."""
    pairs = edges.select("src", "dst")
    stars = pairs.mapInArrow(
        partial(local_stars, max_task_rows(edges.sparkSession)), pairs.schema
    )
    # The stars depend on each task's input row order, so materialize them to avoid recomputation.
    reparented = _reparent(materialize(stars.toDF("child", "root"), "stars"), num_salts)
    return reparented.select(F.col("child").alias("src"), F.col("parent").alias("dst"))


def _reparent(stars: DataFrame, num_salts: int) -> DataFrame:
    is_integral = isinstance(stars.schema["child"].dataType, IntegralType)
    salt = F.pmod(
        F.col("child") if is_integral else F.xxhash64("child"), F.lit(num_salts)
    ).cast("int")
    salted = stars.withColumn("salt", salt)
    min_children = salted.groupBy("root", "salt").agg(F.min("child").alias("head"))
    parent = F.when(F.col("child") == F.col("head"), F.col("root")).otherwise(
        F.col("head")
    )
    return lookup(salted, min_children, ["root", "salt"], "inner").select(
        "child", "root", "salt", parent.alias("parent")
    )
