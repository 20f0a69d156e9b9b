"""Language identification with a byte-level convolutional network.

A window of bytes is embedded, passed through filters of several widths, max-pooled and classified
by a softmax (based on Kim, "Convolutional neural networks for sentence classification", 2014). The
full text is split into fixed-length windows, and class probabilities are averaged across them.
The network is trained on a bounded sample, and inference runs per partition without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.batches import (
    counts_to_offsets,
    numbers,
    parent_indices,
    concat_ranges,
)
from idweave.llm.frames import apply_text_kernel, sample_per_class, sanitize_utf8
from idweave.llm.optimizer import Adam
from idweave.llm.words import SPACE, concat_text_bytes

UNDETERMINED = "und"
WINDOW_BYTES = 128

_EMBEDDING_SIZE = 8
_EXCERPT_CHARACTERS = 1024
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
# Fraction of training windows to truncate, so the network also handles very short texts.
_SHORTENED_SHARE = 0.3


class ByteNetwork(NamedTuple):
    """A trained byte-level CNN. Each column of ``filters`` is one filter, zero-padded beyond its width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def widest(self) -> int:
        """Return the maximum filter width in bytes."""
        return len(self.filters) // _EMBEDDING_SIZE

    def convolve(self, windows: np.ndarray) -> np.ndarray:
        """Embed the bytes and apply the filters: (window, byte) -> (position, window, filter)."""
        ngrams = sliding_window_view(windows.T, self.widest(), axis=0)
        patches = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(*ngrams.shape[:2], -1)

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ReLU features and softmax probabilities for max-pooled activations."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    max_examples: int = 16_000,
    max_languages: int = 256,
    widths: Sequence[int] = (2, 3, 4, 5),
    filters_per_width: int = 8,
    steps: int = 800,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> ByteNetwork:
    """Train a network on excerpts of at most ``max_examples`` documents, with an equal quota per language.

    Rows with no label or no letters are skipped. The id is used only for sampling.
    If no training rows remain, the network has no classes and predicts ``und`` for every text.
    """
    labelled = docs.select(
        docs[id_col].alias("doc_id"),
        docs[label_col].cast("string").alias("label"),
        docs[text_col].alias("text"),
    ).filter("label IS NOT NULL")
    text = sanitize_utf8(F.col("text"))
    start = F.pmod(
        F.xxhash64(F.lit(2), "doc_id"),
        F.greatest(F.length(text) - _EXCERPT_CHARACTERS + 1, F.lit(1)),
    )
    excerpts = labelled.withColumn(
        "text", F.substring(text, start.cast("int") + 1, _EXCERPT_CHARACTERS)
    )
    sample = sample_per_class(
        excerpts, "label", "doc_id", max_examples, max_languages
    ).toArrow()
    sample = sample.filter(_has_letter(sample["text"]))
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )

    rng = np.random.default_rng(0)
    filter_mask = np.arange(max(widths)).repeat(_EMBEDDING_SIZE)[:, None] < np.repeat(
        widths, filters_per_width
    )
    network = _init_network(languages.tolist(), filter_mask, rng)
    if len(languages):
        _fit(network, filter_mask, sample["text"].combine_chunks(), labels, steps, rng)
    return network


def language_of(text: Column, network: ByteNetwork) -> Column:
    """Return struct(lang_pred, score) with the most likely language of the full text and its probability.

    Null, empty and letterless texts return ``und`` with score 0. Ties are broken by language name.
    """
    return apply_text_kernel(
        text, partial(_identify, network), "lang_pred string, score double"
    )


def filter_by_language_score(
    docs: DataFrame,
    network: ByteNetwork,
    min_score: float = 0.4,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns.

    The default keeps texts that mix two languages evenly. Rows are scored independently, including duplicates.
    """
    scored = docs.select(
        F.struct("*").alias("row"), language_of(docs[text_col], network).alias("found")
    )
    is_confident = (F.col("found.lang_pred") != UNDETERMINED) & (
        F.col("found.score") >= min_score
    )
    return scored.filter(is_confident).select("row.*")


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _identify(network: ByteNetwork, texts: pa.Array) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_indices = np.flatnonzero(numbers(_has_letter(texts)))
    if network.languages and len(valid_indices):
        probabilities = _text_probabilities(network, texts.take(valid_indices))
        predictions[valid_indices] = np.array(network.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[valid_indices] = probabilities.max(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def _text_probabilities(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """Average each text's window probabilities, weighted by byte count. Windows overlap so no n-gram is lost."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts), WINDOW_BYTES)
    stride = WINDOW_BYTES - network.widest() + 1
    counts = -(-np.diff(offsets) // stride)
    text_idx = parent_indices(counts_to_offsets(counts))
    starts = offsets[text_idx] + stride * concat_ranges(0, counts)
    remaining = offsets[text_idx + 1] - starts
    windows = _windows(data, starts, remaining)
    batches = (
        windows[start : start + _BATCH_WINDOWS]
        for start in range(0, len(windows), _BATCH_WINDOWS)
    )
    _, probabilities = network.classify(
        np.concatenate([network.convolve(batch).max(axis=0) for batch in batches])
    )
    sums = np.add.reduceat(
        probabilities * np.minimum(remaining, stride)[:, None],
        counts_to_offsets(counts)[:-1],
    )
    return sums / sums.sum(axis=1, keepdims=True)


def _windows(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Extract a fixed-size window at each start offset, padded with spaces beyond the given length."""
    windows = sliding_window_view(np.frombuffer(data, np.uint8), WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= lengths[:, None]] = SPACE
    return windows


def _init_network(
    languages: list[str], filter_mask: np.ndarray, rng: np.random.Generator
) -> ByteNetwork:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    num_inputs, num_filters = filter_mask.shape
    return ByteNetwork(
        languages,
        embedding=init_weights(0.5, 256, _EMBEDDING_SIZE),
        filters=init_weights(0.2, num_inputs, num_filters) * filter_mask,
        filter_bias=np.zeros(num_filters, np.float32),
        output=init_weights(0.1, num_filters, len(languages)),
        output_bias=np.zeros(len(languages), np.float32),
    )


def _fit(
    network: ByteNetwork,
    filter_mask: np.ndarray,
    texts: pa.Array,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    data, offsets = concat_text_bytes(pc.utf8_lower(texts), WINDOW_BYTES)
    optimizer = Adam(network[1:], _LEARNING_RATE, steps)
    for _ in range(steps):
        text_idx = rng.integers(len(texts), size=_BATCH_WINDOWS)
        starts = rng.integers(
            offsets[text_idx],
            np.maximum(offsets[text_idx + 1] - WINDOW_BYTES, offsets[text_idx]) + 1,
        )
        is_truncated = rng.random(_BATCH_WINDOWS) < _SHORTENED_SHARE
        lengths = np.where(
            is_truncated,
            rng.integers(4, WINDOW_BYTES // 2, _BATCH_WINDOWS),
            WINDOW_BYTES,
        )
        windows = _windows(
            data, starts, np.minimum(lengths, offsets[text_idx + 1] - starts)
        )
        embedding_grad, filters_grad, *other_grads = _gradients(
            network, windows, labels[text_idx]
        )
        optimizer.step([embedding_grad, filters_grad * filter_mask, *other_grads])


def _gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the mean cross-entropy gradient for each parameter. Only the max-pooled positions contribute."""
    activations = network.convolve(windows)
    features, logits_grad = network.classify(activations.max(axis=0))
    logits_grad[np.arange(len(labels)), labels] -= 1
    logits_grad /= len(labels)
    pooled_grad = (logits_grad @ network.output.T) * (features > 0)
    ngrams = sliding_window_view(windows, network.widest(), axis=1)
    peak_ngrams = ngrams[np.arange(len(windows))[:, None], activations.argmax(axis=0)]
    peak_patches = network.embedding[peak_ngrams].reshape(*pooled_grad.shape, -1)
    embedding_grad = np.zeros_like(network.embedding)
    np.add.at(
        embedding_grad,
        peak_ngrams.ravel(),
        (pooled_grad[:, :, None] * network.filters.T).reshape(-1, _EMBEDDING_SIZE),
    )
    filters_grad = np.einsum("wfi,wf->if", peak_patches, pooled_grad)
    return [
        embedding_grad,
        filters_grad,
        pooled_grad.sum(axis=0),
        features.T @ logits_grad,
        logits_grad.sum(axis=0),
    ]
