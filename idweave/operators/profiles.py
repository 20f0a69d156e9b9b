"""Build profiles, which list an identity's identifiers by type in ``id_map``.

A profile is always a single row. An identity that exceeds the row size limit, which takes tens of
millions of members, raises :class:`~idweave.errors.RowTooLarge` before any values are collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.functions.dates import format_run_date
from idweave.operators.graph import Graph
from idweave.operators.identities import (
    MEMBER_FIELDS,
    derive_identity_id,
    label_links,
    resolve_graph,
    representative_sort_key,
)
from idweave.skew.paging import validate_row_size, assign_pages
from idweave.sources.scratch import materialize

# Spark's storage overhead per string in an array.
_BYTES_PER_VALUE = 16
_SIZE_LIMIT_HINT = "use profile_pages or identity_members, which have no such limit"


def _member_bytes() -> Column:
    return F.octet_length("id_type") + F.octet_length("id_value") + _BYTES_PER_VALUE


def _id_map() -> Column:
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("id_type", "id_values")))
    ).alias("id_map")


def _collect_id_maps(members: DataFrame, *keys: str) -> DataFrame:
    values_by_type = members.groupBy(*keys, "id_type").agg(
        F.sort_array(F.collect_set("id_value")).alias("id_values")
    )
    return values_by_type.groupBy(*keys).agg(_id_map())


def build_component_profiles(labelled: DataFrame) -> DataFrame:
    """Build profiles (identity_id, id_map) from distinct identifiers with their weights and components.

    The representative is selected within the same two aggregations, so no join is needed.
    """
    validate_row_size(
        labelled,
        "component",
        _member_bytes(),
        _SIZE_LIMIT_HINT,
        derive_identity_id(F.min(representative_sort_key())),
    )
    return (
        labelled.groupBy("component", "id_type")
        .agg(
            F.sort_array(F.collect_list("id_value")).alias("id_values"),
            F.min(representative_sort_key()).alias("best"),
        )
        .groupBy("component")
        .agg(derive_identity_id(F.min("best")), _id_map())
        .drop("component")
    )


def member_profiles(members: DataFrame) -> DataFrame:
    """Build profiles (identity_id, id_map) from member rows, deduplicating identifiers."""
    validate_row_size(members, "identity_id", _member_bytes(), _SIZE_LIMIT_HINT)
    return _collect_id_maps(members, "identity_id")


def paged_profiles(members: DataFrame, max_bytes: int) -> DataFrame:
    """Build paginated profiles (identity_id, page, id_map) from distinct members, for stores with row size limits.

    A page with multiple members is at most ``max_bytes``, counting each member's type, value and 16 bytes of overhead.
    """
    members = materialize(members.select(*MEMBER_FIELDS), "members")
    paged = assign_pages(
        members, "identity_id", ["id_type", "id_value"], _member_bytes(), max_bytes
    )
    return _collect_id_maps(paged, "identity_id", "page")


def add_generate_date(profiles: DataFrame, run_date: str | None = None) -> DataFrame:
    """Add ``generate_date`` (yyyyMMdd, defaulting to today) to profiles (identity_id, id_map) for publishing."""
    return profiles.withColumn("generate_date", F.lit(format_run_date(run_date)))


def link_profiles(
    links: DataFrame, threshold: float = 0, run_date: str | None = None
) -> DataFrame:
    """Resolve link rows into identities and return their profiles in the output schema."""
    return add_generate_date(
        build_component_profiles(label_links(links, threshold=threshold)), run_date
    )


def graph_profiles(graph: Graph, run_date: str | None = None) -> DataFrame:
    """Build profiles from any graph, as in :func:`link_profiles`.

    An identifier may map to multiple nodes; components with the same representative identifier form one identity.
    """
    return add_generate_date(member_profiles(resolve_graph(graph)), run_date)


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Explode profiles into (identity_id, id_type, id_values) rows."""
    return profiles.select(
        "identity_id", F.explode("id_map").alias("id_type", "id_values")
    )
