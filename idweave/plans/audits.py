"""Data quality audits for feeds and identities, and estimates for sizing a run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from idweave.operators import audits, estimates, feeds
from idweave.sources.tables import read_table


def source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, undated and late-arriving links per source.

    Returns, per source_name in ``id_links``: link_rows, invalid_rows, repeated_rows (extra copies with
    the same nine fields), undated_rows, bad_date_rows, and late_rows (arrived more than seven days
    after their link date).
    """
    return feeds.compute_feed_quality(read_table(spark, data_dir, "id_links"))


def top_hubs(spark: SparkSession, data_dir: str, per_type: int = 20) -> DataFrame:
    """Find the highest-degree identifiers of each type as blocklist candidates.

    Ranks by degree (distinct neighbors), then weight, then value. Returns id_type, id_value, hub_rank,
    degree, weight, and is_blocked (true if already in ``blocked_ids``).
    """
    links = read_table(spark, data_dir, "id_links")
    blocklist = read_table(spark, data_dir, "blocked_ids")
    return audits.find_highest_degree_identifiers(links, blocklist, per_type)


def identity_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of identity sizes to detect overmerging.

    For each observed member count, returns the number of identities of that size and their link_rows.
    """
    return audits.compute_size_histogram(read_table(spark, data_dir, "id_links"))


def overmerged_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identities with multiple accounts, and the identifier that likely caused each merge.

    The suspect is the non-account member with the highest degree. Returns identity_id, accounts,
    members, suspect_type, suspect_value and suspect_degree.
    """
    return audits.find_overmerged(read_table(spark, data_dir, "id_links"))


def type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match rates: the fraction of each type's identifiers that map to each other type.

    Returns, per from_type and to_type that co-occur in an identity: identifiers (total of from_type),
    translatable (at least one candidate), unambiguous (exactly one candidate) and match_rate.
    """
    return audits.compute_match_rates(read_table(spark, data_dir, "id_links"))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise identity overlap between sources.

    A source covers an identity if it supplied any of its link rows. Returns, per source_a and source_b
    that share an identity: identities_a, identities_b, identities_both and their jaccard index.
    """
    return feeds.compute_feed_overlap(read_table(spark, data_dir, "id_links"))


def source_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's unique contribution, to help decide whether a feed is worth keeping.

    Returns, per source_name (including null): distinct pairs excluding self-loops, sole_pairs (unique
    to that source), identifiers, and sole_identifiers (unique to that source).
    """
    return feeds.compute_feed_impact(read_table(spark, data_dir, "id_links"))


def reassigned_identifiers(
    spark: SparkSession, data_dir: str, quiet_days: int = 30
) -> DataFrame:
    """Find likely reassigned identifiers, such as recycled phone numbers, that merge their old and new owners.

    An identifier is flagged if its newest account was first linked to it at least ``quiet_days`` after the
    last link from any other account. Returns id_type, id_value, previous_owner, released_on, new_owner,
    taken_on and the number of owners.
    """
    return audits.find_ownership_changes(
        read_table(spark, data_dir, "id_links"), quiet_days
    )


def approx_distinct_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct identifiers per source and type.

    Returns source_name, id_type, mentions (exact), and identifiers (estimated with a standard error
    under one percent).
    """
    return estimates.estimate_distinct_identifiers(
        read_table(spark, data_dir, "id_links")
    )


def approx_weight_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate edge weight percentiles for each pair of types, to help choose a threshold.

    An edge's weight is the sum of link_weight over its rows in ``weighted_links``. Returns a_type, b_type,
    pct, the exact number of edges, and the weight at that percentile, with a rank error of at most
    0.1%.
    """
    return estimates.estimate_weight_quantiles(
        read_table(spark, data_dir, "weighted_links"), percents
    )


def approx_heavy_identifiers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: identifiers frequent enough to cause data skew.

    Includes every identifier that accounts for at least ``share`` of all link endpoints, and none below
    half that fraction. Returns id_type, id_value and the estimated mentions.
    """
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "id_links"), share)
