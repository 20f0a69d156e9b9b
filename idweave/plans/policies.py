"""Jobs for policy-based resolution of ``id_links`` and for threshold tuning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.operators import policies
from idweave.operators.identities import MEMBER_FIELDS
from idweave.operators.thresholds import score_thresholds, compute_threshold_stats
from idweave.sources.tables import read_table


def resolve_without_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve members, excluding the placeholders in ``blocked_ids`` to prevent false merges.

    Blocked identifiers belong to no identity. A row with a blocked endpoint still adds weight to the other.
    """
    links = read_table(spark, data_dir, "id_links")
    block_list = read_table(spark, data_dir, "blocked_ids")
    return policies.resolve_unblocked(links, block_list).select(*MEMBER_FIELDS)


def resolve_without_hubs(
    spark: SparkSession, data_dir: str, hub_degree: int = policies.HUB_DEGREE
) -> DataFrame:
    """Resolve members, isolating high-degree identifiers such as public terminals to prevent false merges.

    A hub has at least ``hub_degree`` distinct neighbors. Its links add weight but form no edges, so
    it becomes a singleton. Returns id_type, id_value, is_hub, identity_id.
    """
    members = policies.resolve_excluding_hubs(
        read_table(spark, data_dir, "id_links"), hub_degree
    )
    return members.select("id_type", "id_value", "is_hub", "identity_id")


def resolve_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve members after normalizing case, padding and phone punctuation.

    Before validation, types and values are trimmed of spaces and lowercased (A-Z only), and non-digits
    are stripped from phones. Returns the normalized members with spellings, the number of distinct raw
    variants of each.
    """
    return policies.resolve_with_normalization(
        read_table(spark, data_dir, "id_links")
    ).select(*MEMBER_FIELDS, "spellings")


def resolve_date_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 4, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Resolve members from links in a date range, so that stale links such as reassigned phones expire.

    A row contributes edges and weights only if its link_date is a valid date in the inclusive range, or
    the sentinel 00000000, which marks a link that never expires.
    """
    return policies.resolve_period(
        read_table(spark, data_dir, "id_links"), first_day, last_day
    ).select(*MEMBER_FIELDS)


def resolve_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve members separately per business line, for cases where links must not be shared across lines.

    Each link_group, including null, has its own edges and weights. Returns link_group and the
    members; the same identity_id may occur in several groups.
    """
    members = policies.resolve_groups(
        read_table(spark, data_dir, "id_links"), "link_group"
    )
    return members.select("link_group", *MEMBER_FIELDS)


def resolve_by_type_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve members, choosing representatives by type priority so that duplicate links never change an id.

    The representative is the first member ordered by (type_rank in ``id_types``, value, type); unlisted
    types sort last. Returns the members with their representative_type.
    """
    members = policies.resolve_by_rank(
        read_table(spark, data_dir, "id_links"), read_table(spark, data_dir, "id_types")
    )
    return members.select(
        *MEMBER_FIELDS, F.col("representative.id_type").alias("representative_type")
    )


def stable_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign keys that remain stable as links arrive: when two identities merge, the older key is retained.

    The key is derived from the first member ordered by (first arrival, value, type). Returns
    id_type, id_value, stable_id and founded_at.
    """
    return policies.resolve_by_first_seen(
        read_table(spark, data_dir, "id_links")
    ).select(
        "id_type",
        "id_value",
        F.col("identity_id").alias("stable_id"),
        F.col("representative.first_seen").alias("founded_at"),
    )


def resolve_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve members with the manual overrides in ``link_reviews`` applied.

    Uses each pair's latest non-null verdict. True adds an edge between two known identifiers; false removes
    their direct edge, though another path may still connect them. Reviews do not affect weights.
    """
    links = read_table(spark, data_dir, "id_links")
    reviews = read_table(spark, data_dir, "link_reviews")
    return policies.resolve_with_review_overrides(links, reviews).select(*MEMBER_FIELDS)


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (0, 20, 30, 50)
) -> DataFrame:
    """Compute identity count and size statistics for each threshold.

    Returns, per threshold, the number of qualifying pairs, identities and singletons, and the size of
    the largest identity.
    """
    return compute_threshold_stats(read_table(spark, data_dir, "id_links"), thresholds)


def evaluate_against_reviews(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (0, 20, 30)
) -> DataFrame:
    """Compute pairwise precision and recall for each threshold against ``link_reviews``.

    Each pair is counted once, using its latest non-null verdict. Returns, per threshold, true_joins,
    false_joins, missed_joins, true_splits, pair_precision and pair_recall.
    """
    links = read_table(spark, data_dir, "id_links")
    reviews = read_table(spark, data_dir, "link_reviews")
    return score_thresholds(links, reviews, thresholds)
