"""Vectorized word splitting and 64-bit hashing. Hashes are deterministic across tasks and processes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from idweave.llm.batches import byte_strings, flat_bytes, concat_ranges

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SPACE = ord(" ")

# Lookup tables that flag which byte values are part of a word.
_NON_WHITESPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))
# Latin-1, general and CJK punctuation and spaces.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def gram_starts(self, length: int) -> np.ndarray:
        """Return the starting word index of every n-gram of ``length`` words within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.counts() - length + 1, 0)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self, word_indices: np.ndarray) -> pa.Array:
        """Return the selected words as a string array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return byte_strings(
            np.frombuffer(self.data, np.uint8), offsets, pa.string()
        ).take(2 * word_indices)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace without normalization. Null texts yield no words."""
    return _split_texts(texts, _NON_WHITESPACE_TABLE)


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric terms. Null texts yield no terms."""
    return _split_texts(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        ),
        _ALPHANUMERIC_TABLE,
    )


def concat_text_bytes(texts: pa.Array, padding: int) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each prefixed with a space, and append ``padding`` spaces. Return the buffer and text offsets."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(empty, texts, space, null_handling="replace")
    )
    return data.tobytes() + b" " * padding, offsets


def _split_texts(texts: pa.Array, word_byte_table: bytes) -> Words:
    data, text_offsets = concat_text_bytes(texts, padding=8)
    in_word = np.frombuffer(data.translate(word_byte_table), bool)
    transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = transitions[::2] + 1
    ends = transitions[1::2] + 1
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` span. At least seven bytes must follow the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    heads = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = splitmix64(heads + lengths.astype(np.uint64) * ODD_MULTIPLIER)
    long_spans = np.flatnonzero(lengths > 8)
    tails = (
        uint64_view[starts[long_spans] + 8]
        & _LOW_BYTE_MASKS[np.minimum(lengths[long_spans] - 8, 8)]
    )
    hashes[long_spans] = splitmix64(hashes[long_spans] ^ tails)
    for span in long_spans[lengths[long_spans] > 16].tolist():
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every full window ``hashes[i:i + length]`` by repeatedly doubling the window size."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        window_size += step
        hashes = splitmix64(
            hashes[:-step] * (ODD_MULTIPLIER + np.uint64(2 * window_size))
            + hashes[step:]
        )
    return hashes
