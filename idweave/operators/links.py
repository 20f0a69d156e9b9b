"""Validate and aggregate link rows, each of which asserts that two identifiers belong to the same person.

A links DataFrame has the string columns ``left_type, left_value, right_type, right_value``. The optional
``left_weight``, ``right_weight`` and ``link_weight`` columns default to 10 when missing or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.edges import ends, orient_edges
from idweave.functions.identifiers import identifier_key, is_usable, node_id
from idweave.sources.link_files import ENDPOINT_FIELDS
from idweave.sources.tables import require_columns

DEFAULT_WEIGHT = 10
WEIGHT_FIELDS = ("left_weight", "right_weight", "link_weight")


def is_valid_link() -> Column:
    """Check that both endpoints are valid, in a form that supports predicate pushdown."""
    return is_usable("left_type", "left_value") & is_usable("right_type", "right_value")


def rejection_reason() -> Column:
    """Return the reason a row is rejected, or null if it is valid.

    All missing values of a type would act as one identifier and merge unrelated people, and a colon
    in a type could cause key collisions between identifiers.
    """

    def is_missing(suffix: str) -> Column:
        both_present = (F.col(f"left_{suffix}") != "") & (
            F.col(f"right_{suffix}") != ""
        )
        return ~both_present.eqNullSafe(True)

    return (
        F.when(is_missing("type"), "missing_type")
        .when(is_missing("value"), "missing_value")
        .when(
            F.col("left_type").contains(":") | F.col("right_type").contains(":"),
            "colon_in_type",
        )
    )


def accepted_links(links: DataFrame) -> DataFrame:
    """Return the valid links unchanged."""
    require_columns(links, "links", ENDPOINT_FIELDS, "string")
    return links.filter(is_valid_link())


def get_rejected_links(links: DataFrame) -> DataFrame:
    """Return the invalid links, each with its rejection ``reason``."""
    require_columns(links, "links", ENDPOINT_FIELDS, "string")
    return links.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def to_keyed_links(links: DataFrame) -> DataFrame:
    """Return the valid links with their left and right identifier keys added as ``src`` and ``dst``."""
    return accepted_links(links).withColumns(
        {
            "src": identifier_key("left_type", "left_value"),
            "dst": identifier_key("right_type", "right_value"),
        }
    )


def weight_column(links: DataFrame, field: str) -> Column:
    """Return a weight column as a bigint so that sums stay exact, using the default if it is missing or null."""
    default = F.lit(DEFAULT_WEIGHT).cast("bigint")
    return (
        F.coalesce(F.col(field).cast("bigint"), default)
        if field in links.columns
        else default
    )


def can_skip_pair_aggregation(links: DataFrame, threshold: float) -> bool:
    """Check whether pair aggregation is unnecessary: there are no weight columns and one link meets the threshold."""
    return threshold <= DEFAULT_WEIGHT and not set(WEIGHT_FIELDS) & set(links.columns)


def to_graph_links(links: DataFrame) -> DataFrame:
    """Project valid links to the columns that graph tools need, including weights and numeric endpoint IDs."""
    left_weight, right_weight, link_weight = (
        weight_column(links, field).alias(field) for field in WEIGHT_FIELDS
    )
    return to_keyed_links(links).select(
        "left_type",
        "left_value",
        left_weight,
        "right_type",
        "right_value",
        right_weight,
        "link_date",
        "source_name",
        link_weight,
        node_id("src").alias("left_id"),
        node_id("dst").alias("right_id"),
    )


def explode_endpoints(keyed: DataFrame) -> DataFrame:
    """Explode each keyed link into one row per endpoint, with that endpoint's ``node`` and ``weight``."""
    if not {"left_weight", "right_weight"} & set(keyed.columns):
        return ends(keyed).withColumn("weight", weight_column(keyed, "left_weight"))
    left = F.struct(
        F.col("src").alias("node"), weight_column(keyed, "left_weight").alias("weight")
    )
    right = F.struct(
        F.col("dst").alias("node"), weight_column(keyed, "right_weight").alias("weight")
    )
    return keyed.drop("node", "weight").select("*", F.inline(F.array(left, right)))


def aggregate_node_weights(keyed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return (node, weight, ...) per identifier, with its total weight and any additional aggregates over its links."""
    return (
        explode_endpoints(keyed)
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"), *aggregates)
    )


def aggregate_pair_weights(keyed: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate links into (src, dst, link_rows, weight, ...) per unordered pair, including self-loops."""
    weight = F.sum(weight_column(keyed, "link_weight")).alias("weight")
    return (
        orient_edges(keyed)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("link_rows"), weight, *aggregates)
    )


def get_pairs_meeting_threshold(keyed: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose total weight is at least ``threshold``."""
    return aggregate_pair_weights(keyed).filter(F.col("weight") >= threshold)


def build_weighted_edges(keyed: DataFrame, threshold: float) -> DataFrame:
    """Build edges with endpoint weights (src, dst, src_weight, dst_weight) in a single pass over the links.

    A pair that meets the threshold becomes an edge. Any other pair becomes two self-loops, which
    preserve the endpoint weights without connecting the endpoints.
    """
    left, right = (
        weight_column(keyed, field) for field in ("left_weight", "right_weight")
    )
    is_ordered = F.col("src") <= F.col("dst")
    weighted = keyed.withColumns(
        {
            "src_weight": F.when(is_ordered, left).otherwise(right),
            "both_weights": left + right,
        }
    )
    pairs = aggregate_pair_weights(
        weighted,
        F.sum("src_weight").alias("src_weight"),
        F.sum("both_weights").alias("both_weights"),
    )
    src = F.col("src")
    dst = F.col("dst")
    zero = F.lit(0).cast("bigint")
    src_weight = F.col("src_weight")
    dst_weight = F.col("both_weights") - F.col("src_weight")

    def build_edge(*fields: Column) -> Column:
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(
                    fields, ("src", "dst", "src_weight", "dst_weight")
                )
            )
        )

    connecting_edge = F.array(build_edge(src, dst, src_weight, dst_weight))
    self_loops = F.array(
        build_edge(src, src, src_weight, zero), build_edge(dst, dst, dst_weight, zero)
    )
    return pairs.select(
        F.inline(
            F.when(F.col("weight") >= threshold, connecting_edge).otherwise(self_loops)
        )
    )


def compute_node_degrees(pairs: DataFrame) -> DataFrame:
    """Compute (node, weight, degree) from :func:`aggregate_pair_weights` of unweighted links, avoiding a rescan."""
    return (
        ends(pairs)
        .groupBy("node")
        .agg(
            F.sum("weight").alias("weight"),
            F.count_if(F.col("src") != F.col("dst")).alias("degree"),
        )
    )
