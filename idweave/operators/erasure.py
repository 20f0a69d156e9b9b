"""Erasure requests: erasing a person deletes every identifier in their identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.edges import drop_incident_edges
from idweave.errors import ErasureIncomplete
from idweave.functions.identifiers import usable_key
from idweave.operators.policies import label_unblocked
from idweave.skew.joins import lookup
from idweave.skew.sieve import BloomFilter
from idweave.sources.folders import write_table
from idweave.sources.scratch import materialize


def find_identifiers_to_erase(
    links: DataFrame, requests: DataFrame, block_list: DataFrame
) -> DataFrame:
    """Return (node, id_type, id_value, request_id) for all members of each identity matched by a request.

    Links through blocked placeholders are ignored, or one request would erase everyone who shares a placeholder.
    """
    members = label_unblocked(links, block_list)
    requested = requests.groupBy(usable_key().alias("node")).agg(
        F.min("request_id").alias("request_id")
    )
    target_components = (
        members.join(requested, "node")
        .groupBy("component")
        .agg(F.min("request_id").alias("request_id"))
    )
    erased = lookup(members, target_components, "component", "inner").select(
        "node", "id_type", "id_value", "request_id"
    )
    return materialize(erased, "erased")


def count_referencing_rows(links: DataFrame, erased: DataFrame) -> DataFrame:
    """Count the link rows, valid or not, that reference each erased identifier, as (node, link_rows)."""
    nodes = _add_endpoint_keys(links).select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("node")
    )
    matches = lookup(
        BloomFilter(erased, "node").passing(nodes, "node"),
        erased.select("node"),
        "node",
        "left_semi",
    )
    return matches.groupBy("node").agg(F.count("*").alias("link_rows"))


def write_links_excluding_erased(
    links: DataFrame, erased: DataFrame, output_path: str
) -> DataFrame:
    """Write a copy of the links without rows that reference an erased identifier, and verify the written files.

    Only Bloom filter matches are shuffled for the exact check. All other rows are copied without a shuffle.
    """
    candidates, unaffected = BloomFilter(erased, "node").split(
        _add_endpoint_keys(links), "src", "dst"
    )
    false_positives = drop_incident_edges(
        materialize(candidates, "suspect-links"), erased
    )
    written = write_table(
        unaffected.unionByName(false_positives).select(links.columns), output_path
    )
    if not count_referencing_rows(written, erased).isEmpty():
        raise ErasureIncomplete(f"{output_path} still names erased identifiers")
    return written


def _add_endpoint_keys(links: DataFrame) -> DataFrame:
    """Add endpoint keys. Unlike resolution, keep rows with one invalid endpoint: the other is still personal data."""
    return links.withColumns(
        {
            "src": usable_key("left_type", "left_value"),
            "dst": usable_key("right_type", "right_value"),
        }
    )
