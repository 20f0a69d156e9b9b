"""Identity resolution on Spark: resolve linked identifiers into one identity per person."""

from idweave.errors import (
    BatchConflict,
    ErasureIncomplete,
    NotConverged,
    RowTooLarge,
    RunStopped,
)
from idweave.operators.changes import MEMBER_KEY, merge_batch
from idweave.operators.graph import Graph, convert_source, link_graph, numbered_graph
from idweave.operators.identities import member_table, resolve_graph, resolve_links
from idweave.operators.profiles import (
    graph_profiles,
    link_profiles,
    member_profiles,
    paged_profiles,
)
from idweave.operators.views import register_views, run_sql
from idweave.plans.runs import run_link_files, run_link_table, run_resumably
from idweave.sources.keyed_table import KeyedTable
from idweave.sources.link_files import read_link_files
from idweave.sources.profile_files import read_profiles, write_profiles
from idweave.sources.scratch import scratch_scope

__all__ = [
    "MEMBER_KEY",
    "BatchConflict",
    "ErasureIncomplete",
    "Graph",
    "KeyedTable",
    "NotConverged",
    "RowTooLarge",
    "RunStopped",
    "convert_source",
    "graph_profiles",
    "link_graph",
    "link_profiles",
    "member_profiles",
    "member_table",
    "merge_batch",
    "numbered_graph",
    "paged_profiles",
    "read_link_files",
    "read_profiles",
    "register_views",
    "resolve_graph",
    "resolve_links",
    "run_link_files",
    "run_link_table",
    "run_resumably",
    "run_sql",
    "scratch_scope",
    "write_profiles",
]
