"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization machines", 2010).

Each term has a weight and a latent vector, and every pair of terms in a text adds the inner product of
their vectors to the logit. This captures interactions that a linear model cannot, such as an insult that
is toxic only alongside a mention of a group. All pairwise interactions are computed in linear time.

Terms are words and word prefixes, hashed to 32 bits. The model is trained on a bounded sample of
labelled documents and scores full texts without a shuffle.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.batches import (
    counts_to_offsets,
    lists,
    numbers,
    parent_indices,
    concat_ranges,
)
from idweave.llm.frames import apply_text_kernel, sample_per_class
from idweave.llm.optimizer import Adam
from idweave.llm.words import hash_spans, split_terms
from idweave.sources.scratch import materialize, scratch_scope

# Prefix lengths in bytes, used as approximate stems to match other inflections of a word.
_STEM_BYTES = (4, 6)
# Text length in words at which a single term occurrence has half the feature value it has in a very short text.
_LENGTH_NORM_WORDS = 1000
# Chi-squared thresholds at which a term is statistically significant and at which it gets full confidence.
_SIGNIFICANT, _CERTAIN = 10.83, 100
_COMMON_TERMS = 256
_BATCH_SIZE = 128
_LEARNING_RATE = 0.1
# Start with a non-toxic prior so that the weights of common terms do not have to learn it.
_INITIAL_BIAS = -2.0
_REGULARIZATION_STRENGTH = 1e-4


class FactorizationMachine(NamedTuple):
    """A fitted model: the hashed ``terms`` in ascending order, each with a weight and a row of latent factors."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def evaluate(self, examples: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's predicted probability and the weighted sum of its terms' factors."""
        scaled_factors = self.factors[examples.columns] * examples.values[:, None]
        unary_scores = (
            self.weights[examples.columns] * examples.values
            - (scaled_factors**2).sum(axis=1) / 2
        )
        sums = _sum_by_group(
            parent_indices(examples.bounds),
            np.column_stack([unary_scores, scaled_factors]),
            len(examples.bounds) - 1,
        )
        logits = self.bias + sums[:, 0] + (sums[:, 1:] ** 2).sum(axis=1) / 2
        return (1 + np.tanh(logits / 2)) / 2, sums[:, 1:]


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index."""
        counts = np.diff(self.bounds)[rows]
        entries = concat_ranges(self.bounds[rows], counts)
        return SparseRows(
            self.columns[entries], self.values[entries], counts_to_offsets(counts)
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    max_terms: int = 2048,
    rank: int = 8,
    steps: int = 300,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> FactorizationMachine:
    """Train a model on the full texts of at most ``max_examples`` documents, using the 0/1 labels in ``labels``.

    Classes are weighted equally. The vocabulary is the ``max_terms`` terms most associated with the label plus
    the most frequent terms, which may matter only in interactions. A ``rank`` of 0 gives logistic regression.
    Null labels and labels without a matching document are ignored, and duplicate ids keep the maximum label.
    The id is used only as the join and sampling key. If either class is missing, the model always predicts 0.5.
    """
    doc_labels = labels.select(
        labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    with scratch_scope(docs.sparkSession):
        sampled_labels = sample_per_class(
            materialize(doc_labels, "labels"), "label", "doc_id", max_examples, 2
        )
        # Deduplicate, since copies of one text would make all its words look predictive.
        sample = materialize(
            texts.join(F.broadcast(sampled_labels), "doc_id")
            .select("text", "label")
            .distinct(),
            "sample",
        )
        terms, chi_squared = _select_terms(sample, max_terms)
        features = apply_text_kernel(
            F.col("text"),
            partial(_extract_feature_lists, terms),
            "columns array<int>, values array<float>",
        )
        examples = sample.select(
            "label", F.xxhash64("text").alias("draw"), features.alias("features")
        )
        examples = (
            examples.orderBy("draw", "label")
            .limit(max_examples)
            .select("label", "features.*")
            .toArrow()
        )
    columns, values = (
        examples[name].combine_chunks() for name in ("columns", "values")
    )
    offsets = counts_to_offsets(numbers(columns.value_lengths()))
    feature_matrix = SparseRows(
        numbers(columns.flatten()), numbers(values.flatten()), offsets
    )
    return _fit_model(
        terms, chi_squared, feature_matrix, numbers(examples["label"]), rank, steps
    )


def predict_toxicity(text: Column, model: FactorizationMachine) -> Column:
    """Return the probability that the full text is toxic. Null texts and texts with no known term use only the bias."""
    return apply_text_kernel(
        text,
        lambda texts: pa.array(
            model.evaluate(_extract_features(model.terms, texts))[0]
        ),
        "double",
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence, and the word count of each text."""
    words = split_terms(texts)
    text_indices = parent_indices(words.bounds)
    term_text_indices = [text_indices]
    hashes = [words.hashes()]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts >= length)
        term_text_indices.append(text_indices[long_words])
        hashes.append(
            ~hash_spans(
                words.data, words.starts[long_words], words.starts[long_words] + length
            )
        )
    return (
        np.concatenate(term_text_indices),
        (np.concatenate(hashes) >> np.uint64(32)).astype(np.int64),
        words.counts(),
    )


def _extract_distinct_terms(texts: pa.Array) -> pa.ListArray:
    text_indices, terms, _ = _hash_terms(texts)
    pairs, _ = np.unique(text_indices << 32 | terms, return_counts=True)
    return lists(
        pairs & (1 << 32) - 1, np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    )


def _extract_features(known: np.ndarray, texts: pa.Array) -> SparseRows:
    """Build sparse features for the ``known`` terms. Values approach 1 with term frequency and decrease with text length."""
    text_indices, terms, word_counts = _hash_terms(texts)
    columns = pc.index_in(pa.array(terms), pa.array(known))
    is_known = numbers(columns.is_valid())
    pairs, counts = np.unique(
        text_indices[is_known] << 32 | numbers(columns.drop_null()), return_counts=True
    )
    values = counts / (counts + 1 + 2 * word_counts[pairs >> 32] / _LENGTH_NORM_WORDS)
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    return SparseRows(pairs.astype(np.int32), values.astype(np.float32), offsets)


def _extract_feature_lists(known: np.ndarray, texts: pa.Array) -> pa.StructArray:
    columns, values, offsets = _extract_features(known, texts)
    return pa.StructArray.from_arrays(
        [lists(columns, offsets), lists(values, offsets)], ["columns", "values"]
    )


def _select_terms(sample: DataFrame, max_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms in ascending order and their chi-squared statistics against the label."""
    total_count, toxic_count = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if toxic_count in (0, total_count):
        return np.zeros(0, np.int64), np.zeros(0)
    doc_terms = sample.select(
        "label",
        apply_text_kernel(F.col("text"), _extract_distinct_terms, "array<long>").alias(
            "terms"
        ),
    )
    doc_freq = F.count("*")
    toxic_rate = toxic_count / total_count
    variance = (
        doc_freq
        * (total_count + 1 - doc_freq)
        / total_count
        * toxic_rate
        * (1 - toxic_rate)
    )
    chi_squared = ((F.sum("label") - doc_freq * toxic_rate) ** 2 / variance).alias(
        "association"
    )
    by_term = doc_terms.select("label", F.explode("terms").alias("term")).groupBy(
        "term"
    )
    term_stats = materialize(
        by_term.agg(doc_freq.alias("holders"), chi_squared).filter("holders > 1"),
        "terms",
    )
    significant = (
        term_stats.filter(F.col("association") >= _SIGNIFICANT)
        .orderBy(F.desc("association"), "term")
        .take(max_terms)
    )
    common = term_stats.orderBy(F.desc("holders"), "term").take(_COMMON_TERMS)
    selected = sorted({*significant, *common})
    return np.array([row.term for row in selected], np.int64), np.array(
        [row.association for row in selected]
    )


def _fit_model(
    terms: np.ndarray,
    chi_squared: np.ndarray,
    examples: SparseRows,
    labels: np.ndarray,
    rank: int,
    steps: int,
) -> FactorizationMachine:
    """Minimize the log loss, with stronger L2 regularization for terms less associated with the label."""
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        terms,
        np.zeros(1),
        np.zeros(len(terms)),
        rng.normal(0, 0.01, (len(terms), rank)),
    )
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not len(terms) or not all(map(len, class_indices)):
        return model
    confidence = np.minimum(chi_squared, _CERTAIN) + _SIGNIFICANT
    penalty = _REGULARIZATION_STRENGTH * (confidence.max() / confidence) ** 2
    model.bias.fill(_INITIAL_BIAS)
    optimizer = Adam(model[1:], _LEARNING_RATE, steps)
    for _ in range(steps):
        batch_indices = np.concatenate(
            [rng.choice(indices, _BATCH_SIZE // 2) for indices in class_indices]
        )
        bias_grad, weight_grad, factor_grad = _compute_gradients(
            model, examples.take(batch_indices), labels[batch_indices]
        )
        optimizer.step(
            [
                bias_grad,
                weight_grad + penalty * model.weights,
                factor_grad + penalty[:, None] * model.factors,
            ]
        )
    return model


def _compute_gradients(
    model: FactorizationMachine, batch: SparseRows, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean log loss with respect to the bias, weights and factors."""
    probabilities, factor_sums = model.evaluate(batch)
    error = (probabilities - labels) / len(labels)
    row_indices = parent_indices(batch.bounds)
    other_factor_sums = (
        factor_sums[row_indices] - model.factors[batch.columns] * batch.values[:, None]
    )
    entry_grads = (
        np.column_stack([np.ones(len(row_indices)), other_factor_sums])
        * (error[row_indices] * batch.values)[:, None]
    )
    term_grads = _sum_by_group(batch.columns, entry_grads, len(model.terms))
    return [error.sum(keepdims=True), term_grads[:, 0], term_grads[:, 1:]]


def _sum_by_group(groups: np.ndarray, rows: np.ndarray, num_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, num_groups) for column in rows.T]
    )
