"""Edge weight threshold tuning. All candidate thresholds are evaluated in a single run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.algorithms.edges import ends, scope_nodes, drop_self_loops
from idweave.operators.links import to_keyed_links, aggregate_pair_weights
from idweave.operators.reviews import get_latest_verdicts
from idweave.skew.joins import lookup_endpoints
from idweave.sources.scratch import materialize


def compute_threshold_stats(links: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return resolution statistics per threshold: (threshold, pairs, identities, singletons, largest)."""
    pairs = materialize(aggregate_pair_weights(to_keyed_links(links)), "pairs")
    filtered_pairs = _filter_pairs_by_threshold(pairs, thresholds)
    sizes = (
        _label_components_by_threshold(filtered_pairs)
        .groupBy(F.col("node.scope").alias("threshold"), "component")
        .count()
    )
    component_stats = sizes.groupBy("threshold").agg(
        F.count("*").alias("groups"),
        F.sum("count").alias("grouped"),
        F.max("count").alias("largest"),
    )
    identifier_counts = _explode_thresholds(
        ends(pairs).agg(F.count_distinct("node").alias("identifiers")), thresholds
    )
    singletons = F.col("identifiers") - F.col("grouped")
    return (
        identifier_counts.join(
            filtered_pairs.groupBy("threshold").agg(F.count("*").alias("pairs")),
            "threshold",
            "left",
        )
        .join(component_stats, "threshold", "left")
        .fillna(0)
        .select(
            "threshold",
            "pairs",
            (F.col("groups") + singletons).alias("identities"),
            singletons.alias("singletons"),
            F.greatest("largest", F.least(singletons, F.lit(1))).alias("largest"),
        )
    )


def score_thresholds(
    links: DataFrame, reviews: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute each threshold's confusion matrix, precision and recall against the reviewed pairs."""
    components = _label_components_by_threshold(
        _filter_pairs_by_threshold(
            aggregate_pair_weights(to_keyed_links(links)), thresholds
        )
    )
    verdicts = _explode_thresholds(
        materialize(get_latest_verdicts(reviews), "verdicts"), thresholds
    )
    predicted_match = (F.col("src_component") == F.col("dst_component")).eqNullSafe(
        True
    )
    actual_match = F.col("same_person")
    confusion_counts = (
        lookup_endpoints(scope_nodes(verdicts, "threshold", "src", "dst"), components)
        .groupBy("threshold")
        .agg(
            F.count_if(predicted_match & actual_match).alias("true_joins"),
            F.count_if(predicted_match & ~actual_match).alias("false_joins"),
            F.count_if(~predicted_match & actual_match).alias("missed_joins"),
            F.count_if(~predicted_match & ~actual_match).alias("true_splits"),
        )
    )
    all_thresholds = _explode_thresholds(
        links.sparkSession.range(1, numPartitions=1), thresholds
    ).select("threshold")
    true_positives = F.col("true_joins")
    return (
        all_thresholds.join(confusion_counts, "threshold", "left")
        .fillna(0)
        .withColumn(
            "pair_precision",
            F.try_divide(true_positives, true_positives + F.col("false_joins")),
        )
        .withColumn(
            "pair_recall",
            F.try_divide(true_positives, true_positives + F.col("missed_joins")),
        )
    )


def _explode_thresholds(df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    return df.withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))


def _filter_pairs_by_threshold(
    pairs: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    return _explode_thresholds(drop_self_loops(pairs), thresholds).filter(
        F.col("weight") >= F.col("threshold")
    )


def _label_components_by_threshold(filtered_pairs: DataFrame) -> DataFrame:
    return label_components(scope_nodes(filtered_pairs, "threshold", "src", "dst"))
