"""Reports on link feeds, each identified by its ``source_name``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.components import find_components
from idweave.algorithms.edges import ends, orient_edges, drop_self_loops
from idweave.functions.dates import UNDATED, parse_day, utc_day
from idweave.operators.graph import build_link_edges
from idweave.operators.identities import enrich_links
from idweave.operators.links import to_keyed_links, rejection_reason
from idweave.sources.link_files import LINK_FIELDS
from idweave.sources.scratch import materialize

LATE_AFTER_DAYS = 7


def compute_feed_quality(
    links: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count total, invalid, duplicate, undated, malformed-date and late-arriving rows per source_name."""
    is_late = (
        F.datediff(utc_day("arrived_at"), parse_day("link_date")) > late_after_days
    )
    link_counts = links.groupBy(*LINK_FIELDS).agg(
        F.count("*").alias("rows"), F.count_if(is_late).alias("late")
    )
    is_undated = F.coalesce("link_date", F.lit(UNDATED)) == UNDATED

    def count_rows_where(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0)).alias(name)

    return link_counts.groupBy("source_name").agg(
        F.sum("rows").alias("link_rows"),
        count_rows_where(rejection_reason().isNotNull(), "invalid_rows"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
        count_rows_where(is_undated, "undated_rows"),
        count_rows_where(
            ~is_undated & parse_day("link_date").isNull(), "bad_date_rows"
        ),
        F.sum("late").alias("late_rows"),
    )


def compute_feed_overlap(links: DataFrame) -> DataFrame:
    """For each pair of sources, count the identities in each and in both, and compute the Jaccard index.

    Identities are first counted by their set of sources. Pairs are exploded per distinct set, not per identity.
    """
    components = find_components(build_link_edges(links))
    enriched = enrich_links(
        links.filter(F.col("source_name").isNotNull()), components, "component"
    )
    source_sets = enriched.groupBy("component").agg(
        F.sort_array(F.collect_set("source_name")).alias("sources")
    )
    overlap = (
        source_sets.groupBy("sources")
        .count()
        .withColumn("source_a", F.explode("sources"))
        .withColumn("source_b", F.explode("sources"))
        .groupBy("source_a", "source_b")
        .agg(F.sum("count").alias("identities_both"))
    )
    # A source shares all its identities with itself, so the self-pair holds the source's total.
    shared_count = F.col("identities_both")
    totals = {
        f"identities_{side}": F.max(shared_count).over(
            Window.partitionBy(f"source_{side}")
        )
        for side in "ab"
    }
    return (
        overlap.withColumns(totals)
        .filter(F.col("source_a") < F.col("source_b"))
        .select("source_a", "source_b", *totals, shared_count)
        .withColumn(
            "jaccard",
            shared_count
            / (F.col("identities_a") + F.col("identities_b") - shared_count),
        )
    )


def compute_feed_impact(links: DataFrame) -> DataFrame:
    """Count the pairs and identifiers that each source_name contributes, and how many are exclusive to it."""
    edges = (
        orient_edges(to_keyed_links(links))
        .select("src", "dst", "source_name")
        .distinct()
    )
    edges = materialize(edges, "claims")
    pairs = _count_total_and_exclusive(drop_self_loops(edges), ["src", "dst"], "pairs")
    identifiers = _count_total_and_exclusive(
        ends(edges).select("node", "source_name").distinct(), ["node"], "identifiers"
    )
    count_columns = ["pairs", "sole_pairs", "identifiers", "sole_identifiers"]
    combined = pairs.unionByName(identifiers, allowMissingColumns=True).fillna(
        0, count_columns
    )
    return combined.groupBy("source_name").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _count_total_and_exclusive(
    df: DataFrame, keys: list[str], metric: str
) -> DataFrame:
    """Count total and exclusive keys per source, in separate rows. ``df`` must be distinct on (keys, source_name)."""
    by_key = df.groupBy(keys).agg(
        F.count("*").alias("sources"), F.first("source_name").alias("source_name")
    )
    exclusive = (
        by_key.filter("sources = 1")
        .groupBy("source_name")
        .agg(F.count("*").alias(f"sole_{metric}"))
    )
    return (
        df.groupBy("source_name")
        .agg(F.count("*").alias(metric))
        .unionByName(exclusive, allowMissingColumns=True)
    )
