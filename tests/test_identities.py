"""Tests for identity resolution rules, on cases small enough to verify by hand. All identifiers are synthetic."""

import pytest
from pyspark import StorageLevel

from idweave import (
    convert_source,
    link_graph,
    link_profiles,
    resolve_graph,
    resolve_links,
    run_sql,
)
from tests.brute_force import digest, path, random_graph, shuffled, star
from tests.support import make_df, link, make_links_df, rows

HOUSEHOLD_LINKS = [
    link("account=ada", "phone=2"),
    link("phone=2", "account=ada"),
    link("account=ada", "email=z@x.test"),
    link("account=bo", "phone=1"),
]


def collect_identity_map(members_df):
    return dict(rows(members_df.select("node", "identity_id")))


def test_identity_id_is_derived_from_least_frequent_member(spark):
    assert rows(
        link_profiles(make_links_df(spark, HOUSEHOLD_LINKS), run_date="20240102")
    ) == {
        (
            digest("email::z@x.test"),
            (("account", ("ada",)), ("email", ("z@x.test",)), ("phone", ("2",))),
            "20240102",
        ),
        (digest("phone::1"), (("account", ("bo",)), ("phone", ("1",))), "20240102"),
    }


def test_handles_ties_self_links_and_separators(spark):
    links = [
        link("B=x", "A=x"),
        link("A=y", "A=y"),
        link("A=p::q", "B=z"),
        link("A::p=q", "B=w"),
    ]
    assert rows(
        resolve_links(make_links_df(spark, links)).select(
            "id_type", "id_value", "weight", "identity_id"
        )
    ) == {
        ("A", "x", 10, digest("A::x")),
        ("B", "x", 10, digest("A::x")),
        ("A", "y", 20, digest("A::y")),
        ("A", "p::q", 10, digest("A::p::q")),
        ("B", "z", 10, digest("A::p::q")),
    }


def test_threshold_above_all_edge_weights_yields_singletons(spark):
    identity_map = collect_identity_map(
        resolve_links(make_links_df(spark, HOUSEHOLD_LINKS), threshold=20.5)
    )
    assert len(identity_map) == 5 and all(
        identity_id == digest(node) for node, identity_id in identity_map.items()
    )


def test_resolution_is_invariant_to_order_direction_partitioning_and_contraction(
    small_tasks,
):
    edges = path(0, 60) + star(100, 60) + random_graph(200, 60, 50)
    links_df = make_links_df(small_tasks, [link(f"n={a}", f"n={b}") for a, b in edges])
    reversed_df = make_links_df(
        small_tasks, [link(f"n={b}", f"n={a}") for a, b in shuffled(edges)]
    )
    graph = (
        link_graph(reversed_df).partitioned(3).contracted().partitioned(5, by="source")
    )
    assert collect_identity_map(resolve_graph(graph)) == collect_identity_map(
        resolve_links(links_df)
    )


def test_graph_can_be_persisted_and_unpersisted(spark):
    graph = link_graph(make_links_df(spark, HOUSEHOLD_LINKS)).persist(
        edge_level=StorageLevel.MEMORY_ONLY
    )
    assert graph.vertices.storageLevel.useDisk and not graph.edges.storageLevel.useDisk
    assert not any(df.is_cached for df in graph.unpersist())


def test_resolves_source_with_custom_converters(spark):
    def to_edges(referrals_df, _):
        return referrals_df.selectExpr("member AS src", "sponsor AS dst")

    def to_vertices(referrals_df, id_type):
        return referrals_df.selectExpr(
            "member AS node",
            f"'{id_type}' AS id_type",
            "name AS id_value",
            "member AS weight",
        )

    referrals_df = make_df(
        spark, [(1, 9, "c"), (2, 9, "b"), (3, None, "a")], "member", "sponsor", "name"
    )
    graph = convert_source(referrals_df, "club", to_edges, to_vertices)
    assert collect_identity_map(resolve_graph(graph)) == {
        1: digest("club::c"),
        2: digest("club::c"),
        3: digest("club::a"),
    }


def test_rejects_missing_or_non_string_endpoint_columns(spark):
    with pytest.raises(
        ValueError, match="left_value is bigint, right_value is missing"
    ):
        resolve_links(
            make_df(spark, [("a", 7, "b")], "left_type", "left_value", "right_type")
        )


def test_all_five_views_are_queryable(spark):
    views = ("links", "edges", "vertices", "members", "profiles")
    count_subqueries = ", ".join(f"(SELECT count(*) FROM {view})" for view in views)
    assert tuple(
        run_sql(
            make_links_df(spark, HOUSEHOLD_LINKS), f"SELECT {count_subqueries}"
        ).first()
    ) == (4, 3, 5, 5, 2)
