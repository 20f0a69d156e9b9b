"""Jobs that resolve each input format into profiles or members."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from idweave.algorithms.components import label_components
from idweave.errors import RunStopped
from idweave.operators.graph import convert_source
from idweave.operators.identities import MEMBER_FIELDS, member_table, resolve_links
from idweave.operators.profiles import (
    build_component_profiles,
    add_generate_date,
    link_profiles,
    paged_profiles,
)
from idweave.operators.records import ACCOUNT_RECORDS, record_edges, record_vertices
from idweave.operators.views import run_sql
from idweave.plans.default_dates import RUN_DATE
from idweave.plans.runs import run_link_files, run_link_table, run_resumably
from idweave.sources.folders import join_path
from idweave.sources.link_files import restore_link_files
from idweave.sources.profile_files import read_profiles, write_profiles
from idweave.sources.scratch import scratch_path
from idweave.sources.tables import read_table, table_path

# Pre-aggregate by identifier and then by identity so that neither join has a hot key.
LINK_KINDS_STATEMENT = """
WITH by_identifier AS (
    SELECT left_type, left_value, right_type, count(*) AS link_rows FROM links GROUP BY ALL
), by_identity AS (
    SELECT identity_id, left_type, right_type, sum(link_rows) AS link_rows
    FROM by_identifier JOIN members ON id_type = left_type AND id_value = left_value
    GROUP BY ALL
), sizes AS (
    SELECT identity_id, count(*) AS size FROM members GROUP BY ALL
)
SELECT left_type, right_type, sum(link_rows) AS link_rows, count(*) AS identities, max(size) AS largest_identity
FROM by_identity JOIN sizes USING (identity_id)
GROUP BY ALL
"""


def resolve_link_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Run the main job: resolve the link files into one profile per identity.

    Restores the ``link_lines`` archive as text files and passes them to
    :func:`~idweave.plans.runs.run_link_files`, which writes ``profiles`` and ``quarantine``. Returns
    the profiles.
    """
    input_folder = restore_link_files(read_table(spark, data_dir, "link_lines"))
    return run_link_files(
        spark,
        input_folder,
        output or scratch_path(spark, "run"),
        contraction=False,
        run_date=run_date,
    )


def resolve_link_files_contracted(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Run the main job with edge contraction enabled. Produces the same profiles.

    Contraction rewrites the edges as star graphs and distributes hub edges before computing connected
    components. It preserves connectivity and weights.
    """
    input_folder = restore_link_files(read_table(spark, data_dir, "link_lines"))
    return run_link_files(
        spark,
        input_folder,
        output or scratch_path(spark, "run"),
        contraction=True,
        run_date=run_date,
    )


def resolve_link_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Run the daily job: resolve ``id_links`` and publish the profiles as a dated snapshot.

    Writes ``profiles`` and ``quarantine``, both partitioned by generate_date; a rerun overwrites only
    its own partition. Returns the profiles for ``run_date``.
    """
    return run_link_table(
        read_table(spark, data_dir, "id_links"),
        output or scratch_path(spark, "run"),
        run_date,
    )


def resolve_account_records(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Build profiles from customer records by converting them to edges and vertices.

    Each phone, email and device in a row of ``account_records`` becomes one link to the row's account,
    across all record versions. Accounts with none of these are omitted from the profiles.
    """
    records = read_table(spark, data_dir, "account_records")
    graph = convert_source(records, ACCOUNT_RECORDS, record_edges, record_vertices)
    return add_generate_date(
        build_component_profiles(label_components(graph.edges, graph.vertices)),
        run_date,
    )


def resolve_with_threshold(
    spark: SparkSession, data_dir: str, threshold: float = 20
) -> DataFrame:
    """Resolve members with a minimum pair weight, so that a single spurious link cannot cause a merge.

    A pair in ``id_links`` becomes an edge only if its weight is at least ``threshold``. Weaker pairs still
    contribute to node weights, and identifiers left without an edge become singletons.
    """
    return resolve_links(read_table(spark, data_dir, "id_links"), threshold).select(
        *MEMBER_FIELDS
    )


def resolve_weighted_links(
    spark: SparkSession, data_dir: str, threshold: float = 0
) -> DataFrame:
    """Resolve members from explicitly weighted links, where negative weights can cancel out a pair.

    A pair in ``weighted_links`` becomes an edge if its link_weight sums to at least ``threshold``. An
    identifier's weight is the sum of its left_weight and right_weight; null weights default to 10.
    Returns id_type, id_value, weight, identity_id.
    """
    members = resolve_links(read_table(spark, data_dir, "weighted_links"), threshold)
    return members.select("id_type", "id_value", "weight", "identity_id")


def identity_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifier-to-identity mapping in long format, with representatives flagged.

    Resolves ``id_links``. Returns id_type, id_value, weight, identity_id, is_representative.
    """
    return member_table(resolve_links(read_table(spark, data_dir, "id_links")))


def profile_pages(
    spark: SparkSession, data_dir: str, max_bytes: int = 16_384
) -> DataFrame:
    """Paginate all profiles for key-value stores that limit row size.

    Returns identity_id, page, id_map. An identity whose types and values exceed ``max_bytes`` is split
    into pages within that limit, with each identifier on exactly one page; other identities have only
    page 0. A single identifier that exceeds the limit gets its own oversized page.
    """
    return paged_profiles(
        resolve_links(read_table(spark, data_dir, "id_links")), max_bytes
    )


def export_profiles_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = RUN_DATE,
) -> DataFrame:
    """Export the profiles to a folder of CSV files and return them as read back from it.

    Resolves ``id_links`` and overwrites the ``profiles`` folder. The files are UTF-8 with a header, and
    id_map is serialized as a JSON object to preserve commas, quotes and line breaks in values.
    """
    folder = join_path(output or scratch_path(spark, "export"), "profiles")
    write_profiles(
        link_profiles(read_table(spark, data_dir, "id_links"), run_date=run_date),
        folder,
        "csv",
    )
    return read_profiles(spark, folder, "csv")


def resolve_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Exercise recovery: stop a run after its first checkpoint, resume it, and return the members.

    Runs :func:`~idweave.plans.runs.run_resumably` on ``id_links`` twice. Only the second run, which resumes
    from the checkpoint, publishes ``members``. The result matches an uninterrupted run.
    """
    run_args = (
        spark,
        table_path(data_dir, "id_links"),
        output or scratch_path(spark, "run"),
    )
    with suppress(RunStopped):
        run_resumably(*run_args, should_stop=lambda step: True)
    return run_resumably(*run_args).select(*MEMBER_FIELDS)


def sql_over_identity_views(
    spark: SparkSession, data_dir: str, statement: str = LINK_KINDS_STATEMENT
) -> DataFrame:
    """Run ad hoc SQL over the resolved links; by default, summarize the link types that connect identities.

    The statement may use the views in :mod:`idweave.operators.views`. The default query returns, per
    left_type and right_type, link_rows (row count), identities (number of identities containing those
    rows) and largest_identity (their maximum size).
    """
    return run_sql(read_table(spark, data_dir, "id_links"), statement)
