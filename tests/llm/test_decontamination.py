from itertools import combinations

import pytest

from idweave.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from idweave.llm.jobs import benchmark_overlaps
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    overlapping_tokens,
    generate_words,
)
from tests.support import bag, rows, read_table_rows


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_matches_all_alignments(actual, texts, items):
    actual = {row.doc_id: row for row in actual.collect()}
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        expected = {
            (pos, item_id)
            for item_id in items
            for pos in overlapping_tokens(texts[doc_id], items[item_id])
        }
        assert {
            (pos, item_id)
            for start, end, item_id in row.overlaps
            for pos in range(start, end)
        } == expected
        assert (row.contaminated, row.overlap_tokens) == (
            bool(expected),
            len({pos for pos, _ in expected}),
        )


def test_job_matches_brute_force(spark, small_corpus, small_texts):
    items = {
        row["item_id"]: row["text"]
        for row in read_table_rows(small_corpus, "benchmark")
    }
    assert_matches_all_alignments(
        benchmark_overlaps(spark, small_corpus), small_texts, items
    )


def test_detects_overlap_with_any_two_substitutions_but_not_three(spark):
    item = generate_words(0, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        ["other" if pos in positions else word for pos, word in enumerate(item)]
        for positions in substitutions
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, [item])
    )
    assert rows(result_df.select("doc_id", "contaminated")) == set(
        enumerate(len(positions) == 2 for positions in substitutions)
    )


def test_short_items_repeats_and_edge_cases_match_brute_force(small_tasks):
    items = [
        generate_words(1, 40),
        generate_words(2, 12),
        generate_words(3, 8),
        generate_words(4, 7),
        generate_words(5, 30, vocabulary=2),
        None,
        "",
    ]
    texts = [
        generate_words(seed, 9)
        + replace_random_words(items[0], seed, seed % 12)
        + generate_words(seed, 9)
        for seed in range(10, 40)
    ]
    texts += [
        replace_random_words(items[1], 0, 1),
        replace_random_words(items[1], 0, 2),
        items[2],
        replace_random_words(items[2], 0, 1),
        items[3],
    ]
    texts += [
        items[0][:10],
        items[0][10:20],
        items[0] + items[1] + items[0],
        generate_words(6, 300, vocabulary=2),
    ]
    texts += [", ".join(items[0]).upper(), *EDGE_CASE_TEXTS]
    result_df = find_contamination(
        make_documents_df(small_tasks, texts),
        make_benchmark_df(small_tasks, [*items, items[0]]),
    )
    assert_matches_all_alignments(
        result_df, dict(enumerate(texts)), dict(enumerate(items))
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    item = generate_words(1, 20)
    docs_df = make_documents_df(
        spark, [item, item, generate_words(2, 30), None, "no id"], [1, 1, 2, 3, None]
    )
    assert bag(drop_contaminated(docs_df, make_benchmark_df(spark, [item]))) == bag(
        docs_df.filter("NOT doc_id <=> 1")
    )


def test_empty_tables(spark):
    result_df = find_contamination(
        make_documents_df(spark, [generate_words(1, 20)]), make_benchmark_df(spark, [])
    )
    assert rows(result_df) == {(0, False, 0, ())}
    assert not rows(
        find_contamination(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [generate_words(1, 20)]),
        )
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))
