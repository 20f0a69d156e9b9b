"""Tests for fault tolerance: failed tasks are retried and results do not depend on executor-local state."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark import TaskContext
from pyspark.sql import functions as F

from idweave import resolve_links
from idweave.algorithms.components import find_components
from idweave.sources.scratch import materialize, shared_folder
from tests import brute_force
from tests.brute_force import path, random_graph, shuffled, star
from tests.support import make_df, link, make_links_df, physical_plan, rows


def inject_task_failure(df):
    """Pass rows through unchanged, but fail the first attempt of partition 0 after it yields all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.partitionId() == 0 and context.attemptNumber() == 0:
            raise OSError("a made-up loss of the executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_find_components_recovers_from_task_failure_in_every_pass(small_tasks):
    edges = shuffled(path(0, 60) + star(100, 60) + random_graph(200, 60, 40))
    components_df = find_components(
        make_df(small_tasks, edges, "src", "dst").repartition(4),
        weight=F.lit(1),
        store=lambda df, name: materialize(inject_task_failure(df), name),
    )
    labelled_nodes = rows(components_df)
    assert brute_force.group_by_label(
        row[:2] for row in labelled_nodes
    ) == brute_force.components(edges)
    assert sum(weight for *_, weight in labelled_nodes) == 2 * len(edges)


def test_result_reads_only_from_shared_storage(spark):
    members_df = resolve_links(
        make_links_df(spark, [link("a=1", "b=1"), link("b=1", "c=1")])
    )
    files = [Path(urlparse(uri).path) for uri in members_df.inputFiles()]
    assert files and all(file.is_relative_to(shared_folder(spark)) for file in files)
    assert not any(
        scan in physical_plan(members_df)
        for scan in ("ExistingRDD", "InMemoryTableScan", "LocalTableScan")
    )
