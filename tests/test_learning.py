"""Tests for jobs with no exact expected output, evaluated on held-out labels and synthetic data."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from idweave.plans import learned
from idweave.plans.common_sql import links_cte, build_query
from idweave.plans.ingestion_sql import VERTEX_WEIGHTS
from idweave.plans.resolution_sql import PLAIN_MEMBERS
from idweave.plans.structure import split_into_communities
from tests.brute_force import digest, group_by_label
from tests.support import (
    utc_timestamp,
    end,
    link,
    rows,
    run_duckdb,
    read_table_rows,
    write_data_dir,
)

CUTOFF = utc_timestamp("2024-05-01")
LINKED_PAIRS = build_query(
    links_cte(),
    "SELECT DISTINCT a_type, a_value, b_type, b_value FROM links WHERE a <> b",
)


@pytest.fixture(scope="module")
def larger(data_root):
    return str(data_root / "sf0.01")


def read_review_labels(input_dir, held_out=False):
    """Return (smaller endpoint, larger endpoint, same_person) labels.

    With ``held_out``, include only pairs first reviewed at or after the cutoff.
    """
    query = build_query(
        links_cte("link_reviews"),
        "SELECT (a_type, a_value), (b_type, b_value), same_person, reviewed_at, review_id FROM links WHERE a <> b",
    )
    reviews = rows(run_duckdb(query, input_dir))
    train_pairs = {review[:2] for review in reviews if held_out and review[3] < CUTOFF}
    return [
        review[:3]
        for review in reviews
        if review[:2] not in train_pairs and review[2] is not None
    ]


def balanced_accuracy(cluster_ids, reviews):
    counts = Counter(
        (label, a in cluster_ids and cluster_ids[a] == cluster_ids.get(b))
        for a, b, label in reviews
    )
    return (
        sum(
            counts[label, label] / (counts[label, True] + counts[label, False])
            for label in (True, False)
        )
        / 2
    )


def assert_ids_derived_from_min_members(cluster_ids, input_dir):
    weights = {row[:2]: row[2] for row in rows(run_duckdb(VERTEX_WEIGHTS, input_dir))}
    assert cluster_ids.keys() == weights.keys()
    for cluster in group_by_label(cluster_ids.items()):
        representative = min(
            cluster, key=lambda member: (weights[member], member[1], member[0])
        )
        assert cluster_ids[representative] == digest("::".join(representative))


def test_link_trust_meets_auc_threshold_on_held_out_reviews(spark, larger, tmp_path):
    trust = {
        (row[:2], row[2:4]): row[4]
        for row in rows(learned.learn_link_trust(spark, larger, str(tmp_path)))
    }
    scored = [
        (trust[a, b], label)
        for a, b, label in read_review_labels(larger, held_out=True)
        if (a, b) in trust
    ]
    positives, negatives = (
        [score for score, label in scored if label == target]
        for target in (True, False)
    )
    auc = (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
    assert auc >= 0.9
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert tuple(metrics) == pytest.approx(
        (len(positives), len(negatives), auc), abs=1e-3
    )
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_reviews_after_cutoff_do_not_leak_into_trust_scores(spark, data_dir, tmp_path):
    write_data_dir(tmp_path, Path(data_dir), {}, keep_rows=True)
    reviews = pq.read_table(tmp_path / "link_reviews.parquet")
    pq.write_table(
        reviews.filter(pc.field("reviewed_at") < CUTOFF),
        tmp_path / "link_reviews.parquet",
    )
    full_scores, train_only_scores = (
        {row[:4]: row[4] for row in rows(learned.learn_link_trust(spark, input_dir))}
        for input_dir in (data_dir, str(tmp_path))
    )
    assert full_scores == pytest.approx(train_only_scores, abs=1e-8)
    assert set(full_scores) == rows(run_duckdb(LINKED_PAIRS, data_dir))
    assert all(0 <= trust <= 1 for trust in full_scores.values())


def test_learned_resolution_meets_accuracy_threshold_on_held_out_pairs(
    spark, larger, tmp_path
):
    cluster_ids = {
        row[:2]: row[2]
        for row in rows(
            learned.resolve_with_learned_trust(spark, larger, str(tmp_path))
        )
    }
    assert_ids_derived_from_min_members(cluster_ids, larger)
    accuracy = balanced_accuracy(cluster_ids, read_review_labels(larger, held_out=True))
    assert accuracy >= 0.8
    assert spark.read.parquet(
        str(tmp_path / "quality")
    ).first().balanced_accuracy == pytest.approx(accuracy)
    accepted = rows(spark.read.parquet(str(tmp_path / "accepted_links")))
    assert accepted and all(
        cluster_ids[row[:2]] == cluster_ids[row[2:4]] for row in accepted
    )


def test_communities_agree_with_unseen_reviews(spark, larger):
    result = rows(split_into_communities(spark, larger))
    assert {row[:3] for row in result} == rows(run_duckdb(PLAIN_MEMBERS, larger))
    identities, communities = (
        {row[:2]: row[column] for row in result} for column in (2, 3)
    )
    assert_ids_derived_from_min_members(communities, larger)
    assert len({row[2:4] for row in result}) == len(set(communities.values()))
    assert balanced_accuracy(identities, read_review_labels(larger)) < 0.6
    assert balanced_accuracy(communities, read_review_labels(larger)) > 0.78


def test_communities_split_at_spurious_link_and_shared_device(spark, make_folder):
    people = [
        [f"{id_type}={name}" for id_type in ("account", "phone", "email")]
        for name in ("ada", "bo")
    ]
    person_links = [
        link(person[i], person[j])
        for person in people
        for i, j in [(0, 1), (0, 1), (0, 2), (1, 2)]
    ]
    kiosk_links = [link(f"account=guest-{n}", "device=kiosk") for n in range(10)]
    edge_cases = [link("phone=ada", "account=bo"), link("cookie=1", "cookie=2")]
    edge_cases += [link("card=1", "card=1"), link("card=", "a=1")]
    result = rows(
        split_into_communities(
            spark, make_folder(id_links=person_links + kiosk_links + edge_cases)
        )
    )
    expected = [
        *people,
        ["cookie=1", "cookie=2"],
        ["card=1"],
        ["device=kiosk"],
        *([f"account={row[1]}"] for row in kiosk_links),
    ]
    assert group_by_label((f"{row[0]}={row[1]}", row[3]) for row in result) == set(
        map(frozenset, expected)
    )
    assert [row[1] for row in result if row[4]] == ["kiosk"]


def test_communities_do_not_merge_on_shared_name(spark, make_folder):
    links = [
        link("email=lee1", "name=Kim Lee"),
        link("email=lee2", "name=Kim Lee"),
        link("email=lee2", "name=K. Lee"),
    ]
    result = rows(split_into_communities(spark, make_folder(id_links=links)))
    expected = [["lee1"], ["Kim Lee"], ["lee2", "K. Lee"]]
    assert group_by_label((row[1], row[3]) for row in result) == set(
        map(frozenset, expected)
    )


def test_flags_placeholders_missing_from_blocklist(spark, larger, make_folder):
    tables = {
        name: [tuple(row.values()) for row in read_table_rows(larger, name)]
        for name in ("id_links", "id_activity")
    }
    input_dir = make_folder(
        **tables,
        blocked_ids=[("device", "0000000000000000", None), ("phone", None, None)],
    )
    ranked = {
        (row.id_type, row.id_value): row
        for row in learned.flag_junk_identifiers(spark, input_dir).collect()
    }
    for placeholder in [("phone", "+9990000000"), ("cookie", "undefined")]:
        assert ranked[placeholder].is_flagged and not ranked[placeholder].is_blocked
        assert ranked[placeholder].junk_rank <= len(ranked) / 100
    scores = sorted((row.junk_score for row in ranked.values()), reverse=True)
    rank_by_score = {
        score: rank for rank, score in reversed(list(enumerate(scores, 1)))
    }
    assert all(
        row.junk_rank == rank_by_score[row.junk_score] for row in ranked.values()
    )
    assert sum(row.is_flagged for row in ranked.values()) <= len(ranked) / 200
    assert all(row.partners > 4 for row in ranked.values() if row.is_flagged)


def test_flags_only_injected_junk_identifiers(spark, make_folder, tmp_path):
    rng = Random(0)
    junk = {
        "device=0": 200,
        "phone=555": 60,
        "email=none": 30,
        "device=kiosk": 20,
        "cookie=null": 12,
    }
    links = [
        link(
            f"account={person}",
            f"{id_type}={person}-{i}",
            f"2024-03-{rng.randint(10, 28)}",
        )
        for person in range(1000)
        for id_type in ("device", "phone", "email", "cookie")
        for i in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    degrees = {**junk, **{f"device=home{i}": rng.randint(2, 4) for i in range(100)}}
    shared_pairs = [
        (f"account={user}", node)
        for node, degree in degrees.items()
        for user in rng.sample(range(1000), degree)
    ]
    input_dir = make_folder(
        id_links=links
        + [link(*pair, f"2024-03-{rng.randint(10, 28)}") for pair in shared_pairs],
        link_reviews=[
            (n, *end(src), *end(dst), dst not in junk, CUTOFF)
            for n, (src, dst) in enumerate(shared_pairs)
        ],
        blocked_ids=[("device", "0", None)],
    )
    flagged = (
        learned.flag_junk_identifiers(spark, input_dir, str(tmp_path))
        .filter("is_flagged")
        .collect()
    )
    assert {f"{row.id_type}={row.id_value}" for row in flagged} == junk.keys()
    assert tuple(spark.read.parquet(str(tmp_path / "quality")).first()) == (
        5,
        5,
        1.0,
        1.0,
    )


def test_suggests_fuzzy_and_record_matches_excluding_names_placeholders_and_refuted_pairs(
    spark, make_folder
):
    id_by_account = {
        "ada": "phone=+1 555-0100",
        "ada2": "Phone=0015550100",
        "bo": "email=Bo@x.test",
        "bo2": "login= bo@x.test",
        "cy": "device=d1",
        "cy2": "cookie=c1",
        "dee": "name=Dee Lo",
        "dee2": "name=lo, dee",
        "fay": "login=F\u00c4y",
        "fay2": "login=fa\u0308y",
        "eve": "card=7",
        "eve2": "card=07",
        **{
            f"gil{n}": f"phone={variant}"
            for n, variant in enumerate(["555 0177", "555-0177", "5550177"])
        },
        "hal": "email=hal.jordan@x.test",
        "hal2": "email=hal.jorden@x.test",
        "ivy": "login=ivy_walker",
        "ivy2": "login=ivy_waker",
        "jo": "email=user2041@x.test",
        "jo2": "email=user2042@x.test",
        **{f"guest{n}": f"cookie=guest{n}" for n in range(6)},
    }
    records = [(1, "cy2", None, None, [None, ""], [{"device_id": "D1"}], CUTOFF)]
    records += [(2, None, "", ["7"], [], None, CUTOFF)]
    records += [
        (10 + n, f"guest{n}", None, ["+1 000"], None, None, CUTOFF) for n in range(6)
    ]
    input_dir = make_folder(
        id_links=[
            link(f"account={account}", node)
            for account, node in [
                *id_by_account.items(),
                ("gil0", id_by_account["gil0"]),
            ]
        ],
        account_records=records,
        link_reviews=[(1, "account", "eve", "account", "eve2", False, CUTOFF)],
    )
    accounts = {
        row[2]: row[1]
        for row in rows(run_duckdb(PLAIN_MEMBERS, input_dir))
        if row[0] == "account"
    }
    suggestions = rows(learned.suggest_missing_links(spark, input_dir))
    assert {
        (*sorted(accounts[identity] for identity in row[:2]), row[4])
        for row in suggestions
    } == {
        ("ada", "ada2", ("phone: spelling",)),
        ("bo", "bo2", ("email: spelling",)),
        ("cy", "cy2", ("device: record",)),
        ("fay", "fay2", ("login: spelling",)),
        ("gil0", "gil1", ("phone: spelling",)),
        ("gil0", "gil2", ("phone: spelling",)),
        ("hal", "hal2", ("email: typo",)),
        ("ivy", "ivy2", ("login: typo",)),
    }


def test_suggestions_meet_precision_and_recall_thresholds_on_unseen_reviews(
    spark, data_root, tmp_path
):
    learned.suggest_missing_links(spark, str(data_root / "sf0.1"), str(tmp_path))
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert min(metrics.confirmed, metrics.refuted) > 200
    assert metrics.precision >= 0.9 and metrics.recall >= 0.8
