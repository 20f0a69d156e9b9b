import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from idweave.llm.batches import counts_to_offsets
from idweave.llm.crowds import split_large_groups
from idweave.llm.hyperminhash import (
    ShingleSets,
    band_keys,
    collision_rate,
    estimate_jaccard,
    shingle_sets,
    sketch,
)
from idweave.llm.jobs import near_duplicate_groups
from idweave.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from idweave.llm.tiles import build_spanning_edges
from tests import brute_force
from tests.llm import plain
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
)
from tests.support import rows


def make_sketch_pairs(num_pairs, num_shared, num_unique):
    """Build sketches for pairs of random sets with ``num_shared`` common elements and ``num_unique`` unique to each."""
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    offsets = counts_to_offsets(np.full(num_pairs, num_shared + num_unique))
    return [
        sketch(ShingleSets(side.ravel(), offsets))
        for side in (hashes[:, num_unique:], hashes[:, :-num_unique])
    ]


@given(
    st.lists(st.none() | st.text("aAÉé \n", max_size=30), max_size=5), st.integers(1, 5)
)
@settings(deadline=None)
def test_hashed_shingles_preserve_intersection_sizes(texts, shingle_size):
    hashed_sets = [
        set(members.tolist())
        for members in shingle_sets(
            pa.array(texts, pa.string()), shingle_size
        ).members()
    ]
    reference_sets = [plain.shingles(text, shingle_size) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@given(st.lists(st.none() | st.text("abc ", max_size=40), max_size=5))
@settings(deadline=None)
def test_shared_sizes_are_upper_bounds(texts):
    bounds = shingle_sets(pa.array(texts, pa.string()), 2).shared_sizes()
    reference_sets = [plain.shingles(text, 2) for text in texts]
    for i, (shingles, bound) in enumerate(zip(reference_sets, bounds, strict=True)):
        assert (
            len(shingles & set().union(*reference_sets[:i], *reference_sets[i + 1 :]))
            <= bound
            <= len(shingles)
        )


@pytest.mark.parametrize("own", [1, 10, 500])
def test_pairs_at_threshold_have_accurate_jaccard_estimates_and_share_an_lsh_band(own):
    left, right = make_sketch_pairs(500, 8 * own, own)
    sizes = np.full(500, 9 * own)
    assert estimate_jaccard(left, right, sizes, sizes)[0].mean() == pytest.approx(
        0.8, abs=0.005
    )
    assert (band_keys(left, 6) == band_keys(right, 6)).any(axis=1).all()


def test_collision_correction_removes_bias_for_disjoint_sets():
    left, right = make_sketch_pairs(4000, 0, 600)
    sizes = np.full(4000, 600)
    observed_collision_rate = ((left == right) & (left != 0)).mean()
    assert collision_rate(sizes, sizes).mean() == pytest.approx(
        observed_collision_rate, rel=0.2
    )
    assert (
        abs(estimate_jaccard(left, right, sizes, sizes)[0].mean())
        < observed_collision_rate / 4
    )


def test_empty_buckets_do_not_cause_band_collisions_for_short_texts():
    left, right = make_sketch_pairs(200, 0, 3)
    assert not (band_keys(left, 6) == band_keys(right, 6)).any()


def test_spanning_edges_find_transitive_matches_without_comparing_all_duplicate_pairs(
    spark,
):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_matcher(tile):
        values = tile["payload"].to_numpy()

        def match_pairs(left, right):
            comparison_count.add(len(left))
            return np.abs(values[left] - values[right]) <= 1

        return match_pairs

    payload = F.when(F.col("id") == 2005, 99).otherwise(
        F.greatest(F.col("id") - 1999, F.lit(0))
    )
    members_df = spark.range(2006).withColumns(
        {"payload": payload, "doc_id": F.col("id")}
    )
    members_df = members_df.selectExpr(
        "1L AS group", "2006L AS size", "20L AS blocks", "doc_id", "payload"
    )
    edges = build_spanning_edges(members_df, make_matcher, any_large=True).collect()
    assert set(brute_force.distances(brute_force.build_adjacency(edges), 0)) == set(
        range(2005)
    )
    assert comparison_count.value < 15 * 2006 and len(edges) < 2 * 2006


def test_large_unmatched_group_uses_fallback_after_few_comparisons_per_member(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def reject_all_pairs(left, right):
        comparison_count.add(len(left))
        return np.zeros(len(left), bool)

    members_df = spark.range(2000).selectExpr(
        "1L AS group", "2000L AS size", "20L AS blocks", "id doc_id", "0 payload"
    )
    edges_df = build_spanning_edges(
        members_df,
        lambda _: reject_all_pairs,
        True,
        lambda group_df: group_df.selectExpr("doc_id src", "0 dst"),
    )
    assert rows(edges_df) == {(doc_id, 0) for doc_id in range(2000)}
    assert comparison_count.value < 15 * 2000


def test_split_large_groups_only_groups_candidate_matches(spark):
    def make_page_shingles(seed, num_unique):
        return [*range(80), *range(1000 * seed, 1000 * seed + num_unique)]

    shingle_rows = [
        (doc_id, make_page_shingles(doc_id, 17 + doc_id % 10))
        for doc_id in range(10, 500)
    ]
    shingle_rows += [
        (1, make_page_shingles(1, 4)),
        (2, make_page_shingles(2, 16)),
        (3, make_page_shingles(3, 16)),
        (4, make_page_shingles(4, 40)),
        (5, make_page_shingles(4, 44)),
        (6, []),
    ]
    group_rows = split_large_groups(
        spark.createDataFrame(
            shingle_rows, "doc_id long, shingles array<long>"
        ).coalesce(2),
        80,
    ).collect()
    candidate_groups = {
        frozenset(other.doc_id for other in group_rows if other.group == row.group)
        for row in group_rows
    }
    assert candidate_groups == {frozenset({1, 2, 3}), frozenset({4, 5})}
    assert {row.doc_id for row in group_rows if row.is_hub} == {1, 4}


def test_templated_pages_match_brute_force(spark):
    template = generate_words(0, 120)
    texts = [template + generate_words(seed, 14 + seed % 40) for seed in range(1, 240)]
    texts += [
        replace_random_words(text, seed, 1 + seed % 4)
        for seed, text in enumerate(texts[30:40])
    ]
    texts = brute_force.shuffled([*texts, template + generate_words(500, 12)])
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), Similarity(block_documents=8)
    )
    assert rows(result_df) == plain.near_duplicates(dict(enumerate(texts)), 5)


def test_job_matches_brute_force(spark, small_corpus, small_texts):
    assert rows(near_duplicate_groups(spark, small_corpus)) == plain.near_duplicates(
        small_texts, 4
    )


def test_large_groups_chains_and_edge_cases_match_brute_force(small_tasks):
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    threshold_words = generate_words(3, 14)
    texts = [base_words] * 20 + [
        replace_random_words(base_words, seed, 1 + seed % 6) for seed in range(60)
    ]
    texts += [chain_words[start : start + 200] for start in range(0, 200, 20)]
    texts += [
        threshold_words,
        threshold_words[:12],
        generate_words(4, 23),
        generate_words(4, 19),
        "A b C",
        "a B\tc",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts = brute_force.shuffled(texts)
    result_df = find_near_duplicates(
        make_documents_df(small_tasks, texts), Similarity(block_documents=12)
    )
    assert rows(result_df) == plain.near_duplicates(dict(enumerate(texts)), 5)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    base_words = generate_words(1, 200)
    docs_df = make_documents_df(
        spark,
        [
            base_words,
            base_words,
            replace_random_words(base_words, 0, 1),
            generate_words(2, 50),
            None,
            "no id",
        ],
        [4, 4, 9, 2, 3, None],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df.select("doc_id")) == {(4,), (2,), (3,)}


def test_empty_input_returns_no_rows(spark):
    assert not rows(find_near_duplicates(make_documents_df(spark, [])))
