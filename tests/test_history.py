"""Tests for the daily history of identities that are too large for a single task."""

from datetime import date, timedelta
from random import Random

from idweave.operators.history import compute_identity_transitions
from idweave.settings import TASK_ROWS_KEY, session_settings
from tests.brute_force import path, random_graph, star
from tests.support import link, make_links_df, rows


def make_dated_links_df(spark, edges, days):
    rng = Random(0)
    arrival_dates = (date(2024, 1, 1) + timedelta(rng.randrange(days)) for _ in edges)
    links = [
        link(f"n={src}", f"n={dst}", day.isoformat())
        for (src, dst), day in zip(edges, arrival_dates)
    ]
    return make_links_df(spark, links)


def test_oversized_history_matches_in_task_replay_without_per_day_writes(
    spark, written
):
    self_loops = [(node, node) for node in range(0, 200, 5)]
    links_df = make_dated_links_df(
        spark,
        star(0, 40) * 2 + path(40, 100) * 2 + random_graph(130, 70, 150) + self_loops,
        days=60,
    )
    with session_settings(spark, {TASK_ROWS_KEY: "120"}):
        join_based_rows = rows(compute_identity_transitions(links_df))
    assert len(written) < 60
    assert join_based_rows == rows(compute_identity_transitions(links_df))
