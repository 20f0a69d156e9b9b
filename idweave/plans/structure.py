"""Structural analysis of the identities in ``id_links``: shortest paths, bridges, k-core rings and splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.algorithms.distances import shortest_path_lengths, k_hop_neighbourhoods
from idweave.algorithms.edges import orient_edges
from idweave.functions.identifiers import key_parts, usable_key
from idweave.operators import structure
from idweave.operators.communities import split_identities
from idweave.operators.graph import build_link_edges
from idweave.operators.links import to_keyed_links
from idweave.operators.policies import HUB_DEGREE
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize
from idweave.sources.tables import read_table


def explain_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each identifier's membership with a shortest path to its identity's representative.

    Returns the members with their hops to the representative, plus via_type and via_value for the smallest
    neighbour that is one hop closer. The representative has 0 hops and no such neighbour.
    """
    return structure.find_paths_to_representatives(
        read_table(spark, data_dir, "id_links")
    )


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length for each pair that a review marked as different people.

    Returns the review_id of each negative review in ``link_reviews``, and the hops of a shortest path
    between its two identifiers: null if either is unknown or no path exists.
    """
    negative_reviews = read_table(spark, data_dir, "link_reviews").filter(
        ~F.col("same_person")
    )
    pairs = orient_edges(to_keyed_links(negative_reviews)).select(
        "review_id", "src", "dst"
    )
    distances = lookup(
        pairs,
        shortest_path_lengths(
            build_link_edges(read_table(spark, data_dir, "id_links")), pairs
        ),
        ["src", "dst"],
    )
    return negative_reviews.select("review_id").join(
        distances.select("review_id", "hops"), "review_id", "left"
    )


def expand_requests(
    spark: SparkSession, data_dir: str, max_hops: int = 3, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Find the identifiers within ``max_hops`` of each requested identifier, without traversing hubs.

    A path may end at an identifier of degree ``hub_degree`` or more but never continues from one. Returns
    request_id, id_type, id_value and hops, for each lookup in ``id_requests`` whose identifier is
    known.
    """
    requests = read_table(spark, data_dir, "id_requests").filter(
        F.col("request_kind") == "lookup"
    )
    origins = requests.select("request_id", usable_key().alias("origin"))
    neighbourhoods = k_hop_neighbourhoods(
        build_link_edges(read_table(spark, data_dir, "id_links")),
        origins,
        max_hops,
        hub_degree,
    )
    results = lookup(origins, materialize(neighbourhoods, "reached"), "origin", "inner")
    return results.select("request_id", *key_parts("node"), "hops")


def bridge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bridge edges between groups of accounts, which are the most likely causes of a false merge.

    Returns each pair whose removal leaves two components that both contain an account, its weight, and
    the component sizes as a_members and b_members.
    """
    return structure.find_anchor_bridges(read_table(spark, data_dir, "id_links"))


def dense_rings(spark: SparkSession, data_dir: str, min_degree: int = 3) -> DataFrame:
    """Find densely connected groups, such as many accounts that share the same few devices.

    A ring is a connected component of the k-core, with k = ``min_degree``. Returns id_type, id_value,
    ring_id (the digest of the ring's smallest member), core_degree and ring_size.
    """
    return structure.find_k_core_rings(
        read_table(spark, data_dir, "id_links"), min_degree
    )


def split_by_nearest_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every identifier to its nearest account, so that each identity has at most one account.

    Ties are broken by the smallest account. Returns id_type, id_value, account_no and hops; the last two
    are null if no account is reachable.
    """
    return structure.find_nearest_anchors(
        read_table(spark, data_dir, "id_links")
    ).withColumnRenamed("anchor", "account_no")


def split_into_communities(
    spark: SparkSession, data_dir: str, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Split over-merged identities into communities that each likely represent one person.

    Returns every identifier with its identity_id, community_id and is_shared, which flags identifiers with
    no single owner: hubs of degree ``hub_degree`` or more, and names with multiple neighbours. See
    :mod:`idweave.operators.communities` for the algorithm.
    """
    return split_identities(read_table(spark, data_dir, "id_links"), hub_degree)
