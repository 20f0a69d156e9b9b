"""Tests comparing sketch estimates with exact counts."""

from collections import Counter

import pytest

from idweave.operators.estimates import find_heavy_hitters
from idweave.plans import activity, activity_sql, audits, audits_sql, ingestion_sql
from tests.support import rows, run_duckdb


@pytest.fixture(params=["odd rows", "larger tables"])
def folder(request, data_dir, data_root):
    return data_dir if request.param == "odd rows" else str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (audits.approx_distinct_identifiers, audits_sql.DISTINCT_IDENTIFIERS),
        (activity.approx_identity_reach, activity_sql.ROLLING_REACH),
    ],
    ids=["identifiers", "reach"],
)
def test_distinct_counts_are_within_five_percent(spark, folder, job, statement):
    exact_counts = {row[:-1]: row[-1] for row in rows(run_duckdb(statement, folder))}
    assert {row[:-1]: row[-1] for row in rows(job(spark, folder))} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    weights = {
        row[:2]: row[2]
        for row in rows(run_duckdb(audits_sql.WEIGHTS_PER_TYPE_PAIR, folder))
    }
    actual = rows(audits.approx_weight_quantiles(spark, folder))
    assert {row[:3] for row in actual} == {
        (*types, percentile) for types in weights for percentile in (10, 50, 90, 99)
    }
    for a_type, b_type, percentile, edge_count, estimate in actual:
        group_weights = weights[a_type, b_type]
        assert edge_count == len(group_weights) and estimate in group_weights
        assert (
            100 * sum(weight < estimate for weight in group_weights)
            <= (percentile + 1) * edge_count
        )
        assert (
            100 * sum(weight <= estimate for weight in group_weights)
            >= (percentile - 1) * edge_count
        )


def assert_heavy_hitters_found(result, exact_counts):
    estimates = {row[:2]: row[2] for row in rows(result)}
    total = exact_counts.total()
    assert {
        identifier
        for identifier, count in exact_counts.items()
        if 1000 * count >= total
    } <= set(estimates)
    for identifier, estimate in estimates.items():
        assert (
            2000 * exact_counts[identifier] >= total
            and 2000 * abs(estimate - exact_counts[identifier]) <= total
        )


def test_finds_heavy_hitter_identifiers(spark, folder):
    exact_counts = Counter(
        {
            row[:2]: row[2] // 10
            for row in rows(run_duckdb(ingestion_sql.VERTEX_WEIGHTS, folder))
        }
    )
    assert_heavy_hitters_found(
        audits.approx_heavy_identifiers(spark, folder), exact_counts
    )


def test_finds_heavy_hitters_near_threshold_in_long_tailed_data(spark):
    # Left value n occurs 2n + 1 times, spread over all partitions; every right value occurs once.
    links_df = spark.range(500**2, numPartitions=7).selectExpr(
        "'left' AS left_type",
        "string(floor(sqrt(pmod(id * 7919, 500 * 500)))) AS left_value",
        "'right' AS right_type",
        "string(id) AS right_value",
    )
    exact_counts = Counter({("left", str(n)): 2 * n + 1 for n in range(500)})
    exact_counts.update(("right", str(n)) for n in range(500**2))
    assert_heavy_hitters_found(find_heavy_hitters(links_df, 0.001), exact_counts)
