"""Links and resolved identities as temporary views for Spark SQL.

========  ===================================================================
links     the valid link rows, with all their columns
edges     a_type, a_value, b_type, b_value, link_rows, weight
vertices  id_type, id_value, weight
members   id_type, id_value, weight, identity_id, is_representative
profiles  identity_id, id_map, generate_date
========  ===================================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from idweave.functions.identifiers import pair_parts
from idweave.operators.identities import label_links, member_table, assign_identity_ids
from idweave.operators.links import (
    accepted_links,
    to_keyed_links,
    get_pairs_meeting_threshold,
)
from idweave.operators.profiles import build_component_profiles, add_generate_date


def register_views(
    links: DataFrame, threshold: float = 0, run_date: str | None = None
) -> None:
    """Resolve the links once and register the five temporary views in their Spark session."""
    components = label_links(links, threshold=threshold)
    views = {
        "links": accepted_links(links),
        "edges": get_pairs_meeting_threshold(to_keyed_links(links), threshold).select(
            *pair_parts(), "link_rows", "weight"
        ),
        "vertices": components.select("id_type", "id_value", "weight"),
        "members": member_table(assign_identity_ids(components)),
        "profiles": add_generate_date(build_component_profiles(components), run_date),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(links: DataFrame, statement: str, threshold: float = 0) -> DataFrame:
    """Register the views for ``links`` and run a SQL statement against them."""
    register_views(links, threshold)
    return links.sparkSession.sql(statement)
