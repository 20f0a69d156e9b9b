"""End-to-end tests of the large-scale code paths: multiple input files, small tasks and no broadcast joins."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from idweave.operators.history import compute_identity_transitions
from idweave.plans.catalog import discover_jobs
from idweave.settings import TASK_ROWS_KEY, session_settings
from tests.brute_force import clique, path, random_graph, shuffled, star
from tests.support import (
    TABLES,
    assert_matches_sql,
    utc_timestamp,
    link,
    make_links_df,
    write_data_dir,
)
from tests.test_jobs import SQL_BY_JOB

JOBS = [
    "identity_members",
    "resolve_with_threshold",
    "resolve_supplied_graph",
    "edge_triplets",
    "propagate_labels_capped",
    "explain_membership",
    "split_by_nearest_account",
    "bridge_links",
    "dense_rings",
    "pair_distances",
    "merge_new_links",
    "retract_source",
    "membership_history",
    "lookup_identities",
    "translate_identifiers",
    "identity_attributes",
    "attribute_purchases",
]
# One oversized component (a hub with a 240-edge chain ending in a clique) and many small ones.
EDGES = shuffled(
    star(0, 120) * 2 + path(120, 240) + clique(360, 5) + random_graph(400, 100, 45)
)


def make_identifier(node):
    return (
        "account" if node % 170 == 1 else ("device", "phone")[node % 2]
    ), f"{node * 37 % 503}"


@pytest.fixture(scope="module")
def hub_and_chain(data_root, tmp_path_factory):
    def make_link(index, src, dst):
        arrived_at, source = (
            ("2024-06-10", "ext.partner_feed")
            if index % 40 == 0
            else ("2024-01-10", "shop")
        )
        return link(
            make_identifier(src),
            make_identifier(dst),
            arrived_at,
            json=f'{{"tier":"{index % 3}"}}',
            source=source,
        )

    noon = utc_timestamp("2024-03-01T12:00")
    nodes = range(0, 500, 7)
    rows_by_table = {
        "id_links": [make_link(index, *edge) for index, edge in enumerate(EDGES)],
        "graph_edges": EDGES,
        "graph_vertices": [
            (node, *make_identifier(node), node * 7 % 11)
            for node in range(500)
            if node % 9
        ],
        "link_reviews": [
            (node, *make_identifier(node), *make_identifier(node // 3), False, noon)
            for node in nodes
        ],
        "id_requests": [
            (node, "lookup", *make_identifier(node), noon) for node in nodes
        ],
        "id_activity": [
            (
                n,
                *make_identifier(n % 3 * n),
                "web",
                noon + timedelta(minutes=n // 4 * 7),
                n % 5 or None,
            )
            for n in range(300)
        ],
    }
    staging_dir = Path(
        write_data_dir(
            tmp_path_factory.mktemp("data"),
            data_root / "sf0.001",
            rows_by_table,
            keep_rows=False,
        )
    )
    output_dir = tmp_path_factory.mktemp("data")
    for name in TABLES:
        table = pq.read_table(staging_dir / f"{name}.parquet")
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            rows_per_file = len(table) // 3 + 1
            pq.write_table(
                table[part * rows_per_file : (part + 1) * rows_per_file],
                output_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(output_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(small_tasks, hub_and_chain, name):
    job = discover_jobs()[name]
    with session_settings(small_tasks, {TASK_ROWS_KEY: "600"}):
        assert_matches_sql(
            job(small_tasks, hub_and_chain), SQL_BY_JOB[job], hub_and_chain
        )


def test_daily_history_stores_changes_instead_of_full_snapshots(spark, written):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(180)]
    links = [link(f"n={i}", f"m={i}", day.isoformat()) for i, day in enumerate(days)]
    assert (
        compute_identity_transitions(make_links_df(spark, links)).count()
        == max(written)
        == 2 * len(links)
    )
