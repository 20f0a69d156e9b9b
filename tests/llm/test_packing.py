import os
import random
from collections import defaultdict
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from idweave.llm.jobs import default_tokenizer, pack_documents
from idweave.llm.packing import (
    assemble_sequences,
    pack_pieces,
    sequence_count_lower_bound,
)
from idweave.llm.tokens import (
    encode_by_word,
    supports_word_level_encoding,
    tokenize_documents,
)
from tests.llm.plain import EDGE_CASE_TEXTS, best_fit_decreasing, make_documents_df
from tests.support import make_df, rows

FRAGMENTS = [
    "The",
    "cat",
    "É",
    "é",
    "ß",
    "Σ",
    "İ",
    "'s",
    "'",
    ".",
    "!",
    ")",
    "7",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "数",
    "😀",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "\u0301", "\u0958", "<|endoftext|>"]), max_size=12
).map("".join)


@cache
def tokenizer(path):
    return Tokenizer.from_file(path)


def reference_pieces(texts, path, max_length):
    for doc_id, text in texts.items():
        token_ids = np.array(
            [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_idx, start in enumerate(range(0, len(token_ids), max_length)):
            yield doc_id, piece_idx, start, len(
                token_ids[start : start + max_length]
            ), token_ids[start : start + max_length].tobytes()


def count_sequences(packed_rows, capacity):
    """Return the number of sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def make_pieces_df(spark, lengths):
    pieces = [(doc_id, 0, length, "clashes") for doc_id, length in enumerate(lengths)]
    return make_df(spark, pieces, "doc_id", "piece", "length", "offset")


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, max_examples=500)
def test_word_level_encoding_matches_full_text_encoding(texts):
    encoder = tokenizer(default_tokenizer())
    _, (token_ids, counts) = encode_by_word(
        encoder, [pa.array(["The other."]), pa.array(["skipped", *texts])[1:]]
    )
    expected = [encoder.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == expected


def test_whitespace_sensitive_tokenizer_falls_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Two  Words.\n", None]
    assert supports_word_level_encoding(
        tokenizer(default_tokenizer())
    ) and not supports_word_level_encoding(tokenizer(path))
    assert rows(tokenize_documents(make_documents_df(spark, texts), path, 3, 1)) == set(
        reference_pieces(dict(enumerate(texts)), path, 3)
    )


def test_job_packs_all_tokens_within_one_sequence_of_best_fit_decreasing(
    spark, small_corpus, small_texts
):
    packed_rows = pack_documents(spark, small_corpus).collect()
    expected = [
        (*piece[:-1], crc32(piece[-1]))
        for piece in reference_pieces(small_texts, default_tokenizer(), 4096)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        count_sequences(packed_rows, 4096)
        <= best_fit_decreasing([row.length for row in packed_rows], 4096) + 1
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64]
    docs_df = make_documents_df(
        spark, [*texts, "one", "no id"], [*range(len(texts)), 3, None]
    )
    packed_df = pack_pieces(tokenize_documents(docs_df, default_tokenizer(), 64, 1), 64)
    expected = list(reference_pieces(dict(enumerate(texts)), default_tokenizer(), 64))
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert sorted(actual) == expected


def test_packing_uses_best_fit_and_resolves_conflicts_by_rank(spark):
    packed_df = pack_pieces(
        make_pieces_df(spark, [90, 80, 70, 60, 19, 19, 40, 10]), 100
    )
    expected_placements = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 0),
        (1, 80),
        (2, 70),
        (3, 60),
        (0, 90),
    ]
    assert (
        packed_df.orderBy("doc_id").select("sequence_id", "offset").collect()
        == expected_placements
    )


def test_packs_skewed_lengths_across_many_range_partitions(small_tasks):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(4, 0.9)) + 1, 256) for _ in range(1000)] + [
        1
    ] * 500
    packed_rows = pack_pieces(make_pieces_df(small_tasks, lengths), 256).collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert count_sequences(packed_rows, 256) <= 1.01 * best_fit_decreasing(lengths, 256)


def test_sequence_count_lower_bound_accounts_for_unusable_capacity():
    length_counts = np.bincount([40] * 10, minlength=101)
    free_capacity_counts = np.bincount([39] * 50 + [80], minlength=101)
    assert sequence_count_lower_bound(length_counts, free_capacity_counts) == 4


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert not rows(
        pack_pieces(
            tokenize_documents(
                make_documents_df(spark, []), default_tokenizer(), 64, 1
            ),
            64,
        )
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(make_pieces_df(spark, [5, 11]), 10)
