"""Tokenize documents into pieces of token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from idweave.kernels.arrays import Batches, chunks
from idweave.llm.batches import (
    counts_to_offsets,
    byte_strings,
    numbers,
    parent_indices,
    concat_ranges,
    split_text_batches,
)
from idweave.llm.frames import texts_by_id, sanitize_utf8

# Chunk size limits. Each distinct word is encoded once per chunk.
_SHARED_WORDS_BYTES = 14 << 20
_SHARED_WORDS_ROWS = 100_000
_WORD_BATCH_SIZE = 20_000
_TRAILING_PUNCTUATION = ".,;:!?"
# Limited to Latin-1: other letters may normalize to include a combining mark, which is then grouped with the punctuation.
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Lowercase ASCII and Latin-1 letters.
_PLAIN_LETTERS = frozenset(
    filter(
        str.isalpha, map(chr, [*range(ord("a"), ord("z") + 1), *range(ord("ß"), 256)])
    )
)
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PROBE_TEXT = " The  cat's naïve,\tself-made ÉTUDE...\n\nNo. 1984: it's (quite) good!? Straße; 'tis 数字, unflappably "

# One (flattened token ids, token count per text) tuple for each array of texts.
EncodedBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``max_tokens``.

    Returns (doc_id, piece, start, length, ids), where ``ids`` holds little-endian uint32 token ids and
    ``start`` is the piece's token offset in the document. A null or empty text yields only ``end_id``.
    Documents with a null id are dropped, and duplicate ids keep the maximum text. Other columns are ignored.

    The tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    by_word = supports_word_level_encoding(_load_tokenizer(definition))
    kernel = partial(
        _tokenize_batches,
        docs.sparkSession.sparkContext.broadcast(definition),
        by_word,
        max_tokens,
        end_id,
    )
    return (
        texts_by_id(docs, id_col, text_col)
        .withColumn("text", sanitize_utf8(F.col("text")))
        .mapInArrow(kernel, _PIECE_SCHEMA)
    )


def supports_word_level_encoding(tokenizer: Tokenizer) -> bool:
    """Probe whether the tokenizer ignores case and whitespace, so that :func:`encode_by_word` matches its output."""
    ((ids, _),) = encode_by_word(tokenizer, [pa.array([_PROBE_TEXT])])
    return ids.tolist() == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids


def encode_whole(tokenizer: Tokenizer, texts: Sequence[pa.Array]) -> EncodedBatches:
    """Encode each text by passing it to the tokenizer in full."""
    for batch in texts:
        encodings = tokenizer.encode_batch_fast(
            batch.to_pylist(), add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        yield numbers(ids.flatten()), numbers(ids.value_lengths())


def encode_by_word(tokenizer: Tokenizer, texts: Sequence[pa.Array]) -> EncodedBatches:
    """Encode each distinct word once and reuse its ids, which is several times faster than :func:`encode_whole`."""
    index_batches, distinct_words = _dictionary_encode_words(texts)
    ids, word_offsets = _encode_words(tokenizer, distinct_words)
    tokens_per_word = np.diff(word_offsets)
    for batch in index_batches:
        word_indices = numbers(batch.values)
        lengths = tokens_per_word[word_indices]
        yield ids[concat_ranges(word_offsets[word_indices], lengths)], np.diff(
            counts_to_offsets(lengths)[numbers(batch.offsets)]
        )


def _dictionary_encode_words(
    texts: Sequence[pa.Array],
) -> tuple[list[pa.ListArray], pa.Array]:
    """Return each text's word indices and the shared dictionary. Word strings are materialized one array at a time."""
    splits = map(pc.ascii_split_whitespace, texts)
    offsets, encoded = zip(
        *((split.offsets, pc.dictionary_encode(split.flatten())) for split in splits)
    )
    unified = pa.chunked_array(encoded).unify_dictionaries().chunks
    return [
        pa.ListArray.from_arrays(bounds, words.indices)
        for bounds, words in zip(offsets, unified)
    ], unified[0].dictionary


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and per-word offsets. Latin words are lowercased and encoded apart from trailing punctuation."""
    pa.default_memory_pool().release_unused()
    trimmed = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_latin_word = pc.match_substring_regex(trimmed, _LATIN_WORD_PATTERN)
    stems = pc.if_else(is_latin_word, pc.utf8_lower(trimmed), words)
    punctuation = pc.if_else(
        is_latin_word,
        pc.replace_substring_regex(words, f"^[^{_TRAILING_PUNCTUATION}]+", ""),
        "",
    )
    parts = pc.dictionary_encode(pa.concat_arrays([stems, punctuation]))
    del trimmed, stems, punctuation
    pa.default_memory_pool().release_unused()
    interleaved_ids = _encode_parts(tokenizer, parts.dictionary).take(
        numbers(parts.indices).reshape(2, -1).T.ravel()
    )
    return numbers(interleaved_ids.flatten()), numbers(interleaved_ids.offsets)[::2]


def _encode_parts(tokenizer: Tokenizer, parts: pa.Array) -> pa.ListArray:
    """Return each part's token ids. Plain words bypass the preprocessing pipeline, which costs more than the model."""
    model = tokenizer.model
    translation_table = {
        ord(letter): _preprocess_text(tokenizer, letter) for letter in _PLAIN_LETTERS
    }

    def encode(part: str) -> list[int]:
        if _PLAIN_LETTERS.issuperset(part):
            return [
                token.id for token in model.tokenize(part.translate(translation_table))
            ]
        return tokenizer.encode(part, add_special_tokens=False).ids

    ids_type = pa.list_(pa.uint32())
    batches = (
        parts[start : start + _WORD_BATCH_SIZE].to_pylist()
        for start in range(0, len(parts), _WORD_BATCH_SIZE)
    )
    return pa.chunked_array(
        [pa.array(map(encode, batch), ids_type) for batch in batches], ids_type
    ).combine_chunks()


def _preprocess_text(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is not None:
        text = "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )
    return text


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _tokenize_batches(
    definition: Broadcast, by_word: bool, max_tokens: int, end_id: int, batches: Batches
) -> Batches:
    # Disable tokenizer parallelism because each task has only one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = partial(
        encode_by_word if by_word else encode_whole, _load_tokenizer(definition.value)
    )
    for chunk in chunks(
        split_text_batches(batches), _SHARED_WORDS_ROWS, _SHARED_WORDS_BYTES
    ):
        chunk_batches = chunk.to_batches()
        for batch, (ids, counts) in zip(
            chunk_batches,
            encode([batch["text"].fill_null("") for batch in chunk_batches]),
        ):
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            piece_counts = counts // max_tokens + 1
            text_indices = parent_indices(counts_to_offsets(piece_counts))
            piece_indices = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                counts[text_indices] + 1 - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": lengths,
                    "ids": byte_strings(ids, ids.itemsize * counts_to_offsets(lengths)),
                }
            )
