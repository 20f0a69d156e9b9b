"""Link ingestion: parsing, quarantine, weighting and type dictionary updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idweave.functions.identifiers import pair_parts
from idweave.operators.dictionary import extend_dictionary
from idweave.operators.graph import build_link_vertices
from idweave.operators.links import (
    accepted_links,
    to_keyed_links,
    to_graph_links,
    get_rejected_links,
    get_pairs_meeting_threshold,
    aggregate_pair_weights,
)
from idweave.sources.folders import join_path, write_table
from idweave.sources.link_files import (
    ENDPOINT_FIELDS,
    read_link_files,
    restore_link_files,
)
from idweave.sources.scratch import scratch_path
from idweave.sources.tables import read_table


def parse_link_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line of the link files into nine fields.

    Restores the ``link_lines`` archive to text files and reads them. Double-quoted fields may contain
    semicolons. Empty and missing fields become null, extra fields are dropped, and values are not
    trimmed or cast.
    """
    return read_link_files(
        spark, restore_link_files(read_table(spark, data_dir, "link_lines"))
    )


def quarantine_bad_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split ``id_links`` into ``accepted`` and ``quarantine`` tables and return the rejected rows with reasons.

    Both tables keep all columns, and each input row goes to exactly one of them. Returns the four endpoint
    fields, source_name, arrived_at and the first reason that applies: missing_type, missing_value or
    colon_in_type.
    """
    links = read_table(spark, data_dir, "id_links")
    output = output or scratch_path(spark, "screened")
    write_table(accepted_links(links), join_path(output, "accepted"))
    rejected_links = write_table(
        get_rejected_links(links), join_path(output, "quarantine")
    )
    return rejected_links.select(
        *ENDPOINT_FIELDS, "source_name", "arrived_at", "reason"
    )


def prepare_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid links with weights and numeric node IDs for use in graph tools.

    Returns one row per valid ``id_links`` row: its endpoints, link_date, source_name, the three weights,
    left_id and right_id. The IDs are 53-bit hashes of ``type::value``, so they are stable across runs.
    """
    return to_graph_links(read_table(spark, data_dir, "id_links"))


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links into one weighted, undirected edge per identifier pair.

    Reads ``id_links``. Returns the pair and its weight; a self-loop is a pair with identical endpoints.
    """
    return aggregate_pair_weights(
        to_keyed_links(read_table(spark, data_dir, "id_links"))
    ).select(*pair_parts(), "weight")


def strong_edges(
    spark: SparkSession, data_dir: str, threshold: float = 20
) -> DataFrame:
    """Return the ``weighted_links`` pairs whose positive and negative weights sum to at least ``threshold``.

    The threshold applies to the sum of link_weight over both directions, not to individual rows; a null
    weight defaults to 10. Returns the pair, link_rows and weight.
    """
    keyed_links = to_keyed_links(read_table(spark, data_dir, "weighted_links"))
    return get_pairs_meeting_threshold(keyed_links, threshold).select(
        *pair_parts(), "link_rows", "weight"
    )


def vertex_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each identifier's weight over all its occurrences in the links.

    Reads ``id_links``. Returns id_type, id_value and weight; a self-loop counts twice for its identifier.
    """
    return build_link_vertices(read_table(spark, data_dir, "id_links")).drop("node")


def extend_type_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``id_types`` with codes assigned to new types, preserving existing codes.

    New types in ``id_links`` are assigned unused codes from 1 to 1023 in ascending order, or null once the
    codes are exhausted. Returns id_type, type_code, is_new and the type's identifier count.
    """
    extended_types = extend_dictionary(
        read_table(spark, data_dir, "id_types"), read_table(spark, data_dir, "id_links")
    )
    return write_table(
        extended_types,
        join_path(output or scratch_path(spark, "dictionary"), "id_types"),
    ).drop("type_rank")
