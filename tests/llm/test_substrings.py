import random
from hashlib import sha256

import pytest

from idweave.llm.jobs import cut_repeated_passages
from idweave.llm.jobs_sql import WORDS_OUTSIDE_REPEATS
from idweave.llm.substrings import RepeatRule, remove_repeated_passages
from tests.brute_force import shuffled
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_words,
    find_repeated_spans,
)
from tests.support import assert_matches_sql, rows, read_table_rows


def assert_matches_all_windows(spark, texts, rule):
    results_by_id = {
        row.doc_id: row
        for row in remove_repeated_passages(
            make_documents_df(spark, texts), rule
        ).collect()
    }
    assert len(results_by_id) == len(texts)
    for doc_id, (words, removed_positions) in find_repeated_spans(
        dict(enumerate(texts)), rule.min_words
    ).items():
        row = results_by_id[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert [
            pos for start, end in row.repeats for pos in range(start, end)
        ] == sorted(removed_positions)
        assert not any(
            start - 1 in removed_positions or end in removed_positions
            for start, end in row.repeats
        )
        assert row.text == " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )


def test_job_matches_sql(spark, small_corpus):
    assert_matches_sql(
        cut_repeated_passages(spark, small_corpus), WORDS_OUTSIDE_REPEATS, small_corpus
    )


def test_job_matches_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(corpus, "documents")}
    expected = set()
    for doc_id, (words, removed_positions) in find_repeated_spans(texts, 50).items():
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected.add(
            (
                doc_id,
                len(words),
                len(removed_positions),
                sha256(deduplicated_text.encode()).hexdigest(),
            )
        )
    assert rows(cut_repeated_passages(spark, corpus)) == expected


@pytest.mark.parametrize("slice_seeds", [4, 1024])
def test_shared_passages_near_duplicates_and_edge_cases_match_brute_force(
    small_tasks, slice_seeds
):
    passage = generate_words(0, 200)
    rng = random.Random(0)
    texts = [
        generate_words(seed, 30) + passage[rng.randrange(80) : rng.randrange(100, 200)]
        for seed in range(1, 30)
    ]
    texts += [replace_random_words(passage, seed, 3) for seed in range(20)]
    texts += [
        generate_words(40, 50),
        "\n\t".join(generate_words(40, 50)),
        generate_words(41, 49),
        generate_words(41, 49),
        generate_words(42, 60) * 3,
    ]
    texts += [
        " ".join(generate_words(40, 50)).upper(),
        generate_words(43, 7) * 20,
        generate_words(43, 7) * 8,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_all_windows(
        small_tasks, shuffled(texts), RepeatRule(slice_seeds=slice_seeds)
    )


@pytest.mark.parametrize(
    "rule", [RepeatRule(12, 3, 1024), RepeatRule(11, 1, 7), RepeatRule(10, 9, 2)]
)
def test_two_word_vocabulary_matches_brute_force(spark, rule):
    assert_matches_all_windows(
        spark,
        [generate_words(seed, seed % 40, vocabulary=2) for seed in range(150)],
        rule,
    )


def test_duplicate_rows_with_same_doc_id_do_not_self_match(spark):
    docs_df = make_documents_df(spark, [generate_words(1, 60)] * 4, [5, 5, None, 8])
    assert rows(remove_repeated_passages(docs_df).select("doc_id", "n_removed")) == {
        (5, 0),
        (8, 60),
    }


def test_empty_input_returns_no_rows(spark):
    assert not rows(remove_repeated_passages(make_documents_df(spark, [])))
