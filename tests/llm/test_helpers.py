from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from idweave.llm.batches import text_slices, rebatch_by_group
from idweave.llm.frames import deduplicate_by_id, sample_per_class
from idweave.llm.sweeps import add_running_total
from idweave.llm.words import hash_ngrams, split_terms, split_words
from tests.llm.plain import make_documents_df, words_of
from tests.support import rows

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x00\xa0", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts().tolist() == [len(words_of(text)) for text in texts]
    assert words.strings(np.arange(len(expected))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_terms_ignore_case_and_punctuation():
    words = split_terms(pa.array(["It’s ÉTÉ,\xa0no.2"]))
    assert words.strings(np.arange(5)).to_pylist() == ["it", "s", "été", "no", "2"]


def test_ngrams_of_different_lengths_hash_differently():
    hashes = split_words(pa.array(["a b c", "a b b c"])).hashes()
    assert hash_ngrams(hashes[:3], 3) != hash_ngrams(hashes[3:], 4)


def test_text_slices_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * 1000] * 50 + [None, "y" * 50_000, ""])
    slices = list(text_slices(texts, 5000))
    assert [i for row_slice in slices for i in range(len(texts))[row_slice]] == list(
        range(len(texts))
    )
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 5


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 7))
@settings(deadline=None)
def test_rebatching_never_splits_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, ["key"], max_bytes=24)
    ]
    groups = [
        list(group) for batch_keys in keys_per_batch for _, group in groupby(batch_keys)
    ]
    assert groups == [list(group) for _, group in groupby(sorted(keys))]


def test_deduplicate_by_id_keeps_max_text_and_preserves_schema(spark):
    docs_df = make_documents_df(
        spark, ["a", "b", None, "c", "c", "no id", None], [1, 1, 1, 2, 2, None, 3]
    )
    deduplicated_df = deduplicate_by_id(docs_df, "doc_id", "text")
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df.select("doc_id", "text")) == {
        (1, "b"),
        (2, "c"),
        (3, None),
    }


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    labelled_df = spark.range(3000).withColumn("label", (F.col("id") < 30).cast("int"))
    sample = rows(sample_per_class(labelled_df, "label", "id", 200, 2))
    assert sum(label for _, label in sample) == 30 and 100 < len(sample) <= 200
    assert sample == rows(
        sample_per_class(labelled_df.repartition(5), "label", "id", 200, 2)
    )


def test_running_total_accumulates_across_range_partitions(spark):
    steps_df = spark.range(500).withColumn("step", F.col("id") % 7 - 3)
    totals_df = add_running_total(steps_df, [F.desc("id")], tasks=4)
    ordered_ids = range(499, -1, -1)
    assert rows(totals_df.select("id", "total")) == set(
        zip(ordered_ids, accumulate(row_id % 7 - 3 for row_id in ordered_ids))
    )
