"""Main entry points for resolving links into profiles or members."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.algorithms.components import find_components, with_components
from idweave.algorithms.contraction import contract_locally
from idweave.functions.dates import format_run_date
from idweave.functions.identifiers import key_parts
from idweave.operators.graph import build_link_edges
from idweave.operators.identities import (
    label_identifiers,
    label_links,
    member_table,
    assign_identity_ids,
)
from idweave.operators.links import (
    to_keyed_links,
    to_graph_links,
    rejection_reason,
    get_rejected_links,
    aggregate_node_weights,
)
from idweave.operators.profiles import (
    build_component_profiles,
    add_generate_date,
    link_profiles,
)
from idweave.sources.folders import join_path, write_table
from idweave.sources.link_files import DETAIL_FIELDS, read_link_files
from idweave.sources.profile_files import (
    read_profiles,
    read_snapshot,
    require_format,
    write_profiles,
    write_snapshot,
)
from idweave.sources.progress import files_fingerprint, create_checkpoint_store
from idweave.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

PREVIEW_LINKS = 50
PREVIEW_PROFILES = 20


def run_link_files(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    contraction: bool = False,
    *,
    threshold: float = 0,
    run_date: str | None = None,
    file_format: str = "parquet",
    preview: bool = False,
) -> DataFrame:
    """Resolve a folder of link files and return the written profiles.

    Writes ``profiles`` and ``quarantine`` under ``output_folder``, overwriting any previous output.
    ``contraction`` simplifies the edge list first without affecting the result. ``run_date`` (yyyyMMdd)
    defaults to today. ``preview`` prints the first raw rows, prepared rows and profiles.
    """
    run_date = format_run_date(run_date)
    require_format(file_format)
    started_at = time.monotonic()
    raw_links = read_link_files(spark, input_folder)
    if preview:
        raw_links.show(PREVIEW_LINKS, truncate=False)
        to_graph_links(raw_links).show(PREVIEW_LINKS, truncate=False)
    with scratch_scope(spark):
        # Materialize to parse the text only once. Only rejected rows need columns beyond the two endpoints.
        is_rejected = rejection_reason().isNotNull()
        links = materialize(
            raw_links.withColumns(
                {name: F.when(is_rejected, raw_links[name]) for name in DETAIL_FIELDS}
            ),
            "links",
        )
        prepared_at = time.monotonic()
        if contraction:
            labelled = label_identifiers(
                aggregate_node_weights(to_keyed_links(links)),
                contract_locally(build_link_edges(links, threshold)),
            )
        else:
            labelled = label_links(links, threshold=threshold)
        write_profiles(
            add_generate_date(build_component_profiles(labelled), run_date),
            join_path(output_folder, "profiles"),
            file_format,
        )
        write_table(get_rejected_links(links), join_path(output_folder, "quarantine"))
    log.info(
        "contraction %s; preparation took %.2f s, resolution %.2f s",
        "on" if contraction else "off",
        prepared_at - started_at,
        time.monotonic() - prepared_at,
    )
    profiles = read_profiles(spark, join_path(output_folder, "profiles"), file_format)
    if preview:
        profiles.show(PREVIEW_PROFILES, truncate=False)
    return profiles


def run_link_table(
    links: DataFrame,
    output_folder: str,
    run_date: str | None = None,
    threshold: float = 0,
) -> DataFrame:
    """Resolve a link table, then publish and return the daily snapshot.

    ``profiles`` and ``quarantine`` under ``output_folder`` are partitioned by ``generate_date``,
    and a rerun overwrites only its own partition.
    """
    spark = links.sparkSession
    run_date = format_run_date(run_date)
    with scratch_scope(spark):
        write_snapshot(
            link_profiles(links, threshold, run_date),
            join_path(output_folder, "profiles"),
            run_date,
        )
    write_table(
        get_rejected_links(links),
        join_path(output_folder, "quarantine", f"generate_date={run_date}"),
    )
    return read_snapshot(spark, join_path(output_folder, "profiles"), run_date)


def run_resumably(
    spark: SparkSession,
    links_path: str,
    output_folder: str,
    threshold: float = 0,
    should_stop: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Resolve a Parquet link table with checkpoints that survive a process restart; return the members.

    Each step is checkpointed to ``progress`` under ``output_folder``, and a later call with the same
    arguments resumes from there. Checkpoints from different input files are never reused. ``members`` is
    published only when all components are final. ``should_stop`` is called after each step; if it
    returns True, :class:`~idweave.errors.RunStopped` is raised.
    """
    run_key = f"{files_fingerprint(spark, links_path)}-threshold-{float(threshold)}"
    checkpoint = create_checkpoint_store(
        join_path(output_folder, "progress", run_key), should_stop
    )
    links = spark.read.parquet(str(links_path))
    components = find_components(build_link_edges(links, threshold), store=checkpoint)
    labelled = checkpoint(
        with_components(aggregate_node_weights(to_keyed_links(links)), components),
        "components",
    )
    members = assign_identity_ids(labelled.select("*", *key_parts("node")))
    return write_table(member_table(members), join_path(output_folder, "members"))
