"""Split large groups of similar documents that are mostly not near-duplicates, such as templated pages.

This uses prefix and positional filtering, with shingles ordered globally from rarest to most frequent.
Two documents have no overlap before their first common shingle. Their intersection is therefore at most
the length of either suffix starting there (``rest``), and their union is at least the size of one plus
the number of preceding shingles in the other (``passed``). See Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008.

Among the documents containing a shingle, the one with the fewest preceding shingles gives the highest
similarity bound for all the others. A document whose bound with that candidate is below the threshold is
pruned for this shingle, and the rest get an edge to the candidate. This needs only aggregations and joins
keyed on single shingles, avoids enumerating all pairs, and never separates a matching pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.components import label_components
from idweave.llm.tiles import NUM_HUBS
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize, scratch_scope


def split_large_groups(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Group rows of (doc_id, shingles) and return (doc_id, group, is_hub).

    Any two documents with a Jaccard similarity of at least ``threshold_pct`` percent share a group.
    Documents with no possible match are dropped. A group's hubs are its most frequent candidate partners.
    """
    with scratch_scope(shingle_sets.sparkSession) as persist_result:
        edges = materialize(
            _candidate_partners(materialize(shingle_sets, "crowd-sets"), threshold_pct),
            "hopeful-partners",
        )
        components = label_components(edges.toDF("src", "dst")).toDF("doc_id", "group")
        in_degrees = components.join(
            edges.groupBy(F.col("partner").alias("doc_id")).count(), "doc_id"
        )
        # Spark applies the rank limit per partition before the shuffle, so no task receives an entire large group.
        rank = F.row_number().over(
            Window.partitionBy("group").orderBy(F.desc("count"), "doc_id")
        )
        hubs = in_degrees.select("doc_id", rank.alias("rank")).filter(
            F.col("rank") <= NUM_HUBS
        )
        result = components.join(hubs, "doc_id", "left").selectExpr(
            "doc_id", "group", "rank IS NOT NULL AS is_hub"
        )
        return persist_result(result, "crowd-groups")


def _candidate_partners(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidate edges (doc_id, partner).

    Each document in a matching pair either is, or points to, the partner for the pair's first common shingle.
    """
    doc_shingles = shingle_sets.select(
        "doc_id", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    doc_shingles = doc_shingles.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        doc_shingles.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    )

    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    size, suffix_length = F.col("size"), F.col("rest")
    ranked = lookup(doc_shingles, shared_shingles, "shingle", "inner")
    ranked = ranked.select(
        "doc_id",
        "size",
        "shingle",
        F.row_number().over(frequency_window).cast("long").alias("rest"),
    )
    prefixes = materialize(
        ranked.filter(100 * suffix_length >= threshold_pct * size), "early-shingles"
    )

    best_partner = F.min(
        F.struct(
            (size - suffix_length).alias("passed"), F.col("doc_id").alias("partner")
        )
    ).alias("best")
    partners = materialize(
        prefixes.groupBy("shingle").agg(best_partner).select("shingle", "best.*"),
        "partners",
    )
    candidates = lookup(prefixes, partners, "shingle", "inner").filter(
        100 * suffix_length >= threshold_pct * (size + F.col("passed"))
    )
    return candidates.filter("doc_id != partner").select("doc_id", "partner").distinct()
