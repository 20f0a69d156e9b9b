"""Estimate the size of a run in advance, using fixed-size mergeable sketches over all rows."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.edges import ends
from idweave.functions.identifiers import key_parts, key_type
from idweave.operators.links import to_keyed_links, aggregate_pair_weights

# 2^14 registers: a standard error of 0.8%, in at most 16 kB per sketch.
HLL_PRECISION = 14
# A relative rank error of at most 0.1%.
QUANTILE_ACCURACY = 1000
_SKETCH_MERGE_PARTITIONS = 64


def estimate_distinct_identifiers(links: DataFrame) -> DataFrame:
    """Return the exact ``mentions`` and estimated distinct ``identifiers`` per source_name and id_type."""
    approx_distinct = F.hll_sketch_estimate(F.hll_sketch_agg("node", HLL_PRECISION))
    by_type = ends(to_keyed_links(links)).groupBy(
        "source_name", key_type("node").alias("id_type")
    )
    return by_type.agg(
        F.count("*").alias("mentions"), approx_distinct.alias("identifiers")
    )


def estimate_weight_quantiles(
    links: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of the summed pair weights per type pair, as (a_type, b_type, pct, edges, weight)."""
    types = key_type("src"), key_type("dst")
    quantiles = F.percentile_approx(
        "weight", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        aggregate_pair_weights(to_keyed_links(links))
        .groupBy(F.least(*types).alias("a_type"), F.greatest(*types).alias("b_type"))
        .agg(
            F.count("*").alias("edges"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("weights"),
        )
        .select(
            "a_type", "b_type", "edges", F.explode("weights").alias("pct", "weight")
        )
        .select("a_type", "b_type", "pct", "edges", "weight")
    )


def find_heavy_hitters(links: DataFrame, min_share: float) -> DataFrame:
    """Return (id_type, id_value, mentions) for all identifiers with at least ``min_share`` of the mentions.

    Uses a single pass with a frequent-items sketch whose count error is below ``min_share / 2`` of all mentions,
    so no identifier under half the threshold is returned.
    """
    # The sketch's error is at most 3.5 / capacity of all mentions, and it never underestimates.
    capacity = ceil(8 / min_share)
    sketches = (
        ends(to_keyed_links(links))
        .withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(node, {capacity})").alias("sketch"),
        )
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {ceil(2 / min_share)})"
    )
    # Unlike a global aggregate, grouping by a constant returns no rows instead of failing on empty input.
    return (
        sketches.groupBy(F.lit(True))
        .agg(F.sum("total").alias("total"), top_k.alias("top"))
        .select("total", F.inline("top"))
        .filter(F.col("count") >= 0.99 * min_share * F.col("total"))
        .select(*key_parts("item"), F.col("count").alias("mentions"))
    )
