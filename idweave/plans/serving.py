"""Serving queries built on resolved identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.identifiers import DEVICE, PHONE
from idweave.operators import serving
from idweave.operators.identities import label_links, resolve_links
from idweave.operators.profiles import build_component_profiles
from idweave.sources.folders import join_path, write_table
from idweave.sources.link_files import ENDPOINT_FIELDS
from idweave.sources.scratch import scratch_path
from idweave.sources.tables import read_table


def lookup_identities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the profile table and serve the lookup requests from that table alone.

    Returns one row per lookup in ``id_requests``: request_id, identity_id, members (the member count) and
    the sorted id_type_list. An unknown identifier gets null, 0 and an empty list.
    """
    profiles = build_component_profiles(
        label_links(read_table(spark, data_dir, "id_links"))
    )
    published = write_table(
        profiles, join_path(output or scratch_path(spark, "published"), "profiles")
    )
    requests = read_table(spark, data_dir, "id_requests").filter(
        F.col("request_kind") == "lookup"
    )
    return serving.lookup_profiles(requests, published).select(
        "request_id", "identity_id", "members", "id_type_list"
    )


def translate_identifiers(
    spark: SparkSession, data_dir: str, from_type: str = DEVICE, to_type: str = PHONE
) -> DataFrame:
    """Map each ``from_type`` identifier to the top-ranked ``to_type`` identifier in the same identity.

    Candidates are ranked by most direct link rows, then most mentions, then smallest value.
    Returns from_value, to_value (null if there is no candidate) and the number of candidates.
    """
    return serving.translate(
        read_table(spark, data_dir, "id_links"), from_type, to_type
    )


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per identity, with its latest account, phone, email and name.

    Ties on arrival time are broken by the smallest value. Returns identity_id, account_no, phone, email,
    full_name, first_seen, last_seen and the number of members.
    """
    return serving.build_golden_records(read_table(spark, data_dir, "id_links"))


def identity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source-provided link tags per identity.

    Tags are parsed by splitting link_label on commas and trimming. Returns identity_id, tag and
    link_rows, the number of link rows with that tag.
    """
    links = read_table(spark, data_dir, "id_links")
    return serving.count_tags(links, resolve_links(links))


def identity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the JSON attributes of each identity's links, keeping the latest value of each.

    Attributes are the top-level string entries of extra_json; malformed JSON is ignored. Returns
    identity_id, attribute_name, the latest attribute_value by arrival time, and the number of
    distinct_values.
    """
    links = read_table(spark, data_dir, "id_links")
    return serving.get_latest_attributes(links, resolve_links(links))


def sample_identities(
    spark: SparkSession, data_dir: str, id_prefix: str = "0"
) -> DataFrame:
    """Deterministically sample whole identities with all their links; each prefix digit keeps 1/16 of them.

    Returns identity_id and the four endpoint fields of every link row of a sampled identity. Resolving the
    sample on its own gives the same identities, so it is suitable for reviews and trial runs.
    """
    links = read_table(spark, data_dir, "id_links")
    return serving.sample_links(links, resolve_links(links), id_prefix).select(
        "identity_id", *ENDPOINT_FIELDS
    )
