"""Detect secrets in text: broad regexes generate candidates, and a random forest filters out false positives.

The classifier is an MLlib random forest trained on labelled findings. Scanning does not shuffle document
text, and neither does redaction as long as the findings table is small enough to broadcast.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from idweave.kernels.arrays import Batches
from idweave.llm.batches import split_text_batches
from idweave.llm.frames import (
    bounded_sample,
    deduplicate_by_id,
    sanitize_utf8,
    wrap_rows,
)
from idweave.llm.secret_candidates import (
    PATTERNS,
    Dictionary,
    extract_features,
    find_candidates,
)
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize, scratch_scope

REDACTED = "[SECRET]"

_FINDING_TEXT_COLUMNS = ("value", "before", "after", "path")
_LOCATION_COLUMNS = ("doc_id", "start", "end", "start_byte", "end_byte")
_CANDIDATE_FEATURES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_LOCATION_COLUMNS, pa.int64()),
        "kind": pa.string(),
        "features": pa.list_(pa.float64()),
    }
)


class SecretModel(NamedTuple):
    """A fitted random forest and the vocabulary used to compute its dictionary coverage feature."""

    forest: RandomForestClassificationModel
    dictionary: list[str]


def train_secret_model(
    findings: DataFrame,
    max_findings: int = 50_000,
    max_words: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 10,
) -> SecretModel:
    """Fit a random forest on at most ``max_findings`` labelled findings (value, before, after, path, is_secret).

    The dictionary holds the ``max_words`` most frequent context words. Null texts are treated as empty
    and unlabelled findings are dropped. Raises ``ValueError`` unless both classes are present.
    """
    text_cols = [
        F.coalesce(sanitize_utf8(findings[name]), F.lit("")).alias(name)
        for name in _FINDING_TEXT_COLUMNS
    ]
    labelled = findings.select(
        *text_cols, findings["is_secret"].cast("int").alias("label")
    ).where("label IS NOT NULL")
    with scratch_scope(findings.sparkSession):
        sample = materialize(
            bounded_sample(materialize(labelled, "labelled"), max_findings), "findings"
        )
        if tuple(sample.agg(F.min("label"), F.max("label")).first()) != (0, 1):
            raise ValueError("the findings must hold both secrets and false positives")
        context_words = F.regexp_extract_all(
            F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{4,}"), 0
        )
        word_counts = (
            sample.select(F.explode(context_words).alias("word"))
            .groupBy("word")
            .count()
            .where("count > 1")
        )
        dictionary = [
            word
            for word, _ in word_counts.orderBy(F.desc("count"), "word").take(max_words)
        ]
        featurized = sample.mapInArrow(
            partial(_featurize_findings, dictionary),
            "label int, features array<double>",
        )
        training_data = materialize(featurized, "examples").withColumn(
            "features", array_to_vector("features")
        )
        forest = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=0,
        )
        return SecretModel(forest.fit(training_data), dictionary)


def score_candidates(
    docs: DataFrame,
    model: SecretModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = "source",
) -> DataFrame:
    """Return (doc_id, start, end, start_byte, end_byte, kind, score) for every candidate in every row.

    Character and UTF-8 byte offsets are zero-based. The matched value is not included.
    """
    path = sanitize_utf8(docs[path_col] if path_col else F.lit(None))
    texts = docs.select(
        docs[id_col].cast("long"), sanitize_utf8(docs[text_col]), path
    ).toDF("doc_id", "text", "path")
    featurized = texts.mapInArrow(
        partial(_featurize_candidates, model.dictionary),
        from_arrow_schema(_CANDIDATE_FEATURES_SCHEMA),
    )
    scored = model.forest.transform(
        featurized.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *_LOCATION_COLUMNS, "kind", vector_to_array("probability")[1].alias("score")
    )


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = "source",
) -> DataFrame:
    """Return (doc_id, n_candidates, n_secrets, secrets) per document, with each secret as (start, end, kind, score).

    Null and empty texts have no candidates, and a null path is treated as empty. Rows with a null ID are
    dropped, and the rest are deduplicated by ID, keeping the text that sorts last. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    findings_by_doc = _aggregate_by_document(
        score_candidates(docs, model, id_col, text_col, path_col), min_score
    )
    secrets = F.coalesce("secrets", F.array())
    return (
        docs.select(docs[id_col].cast("long").alias("doc_id"))
        .join(findings_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.zeroifnull("candidates").alias("n_candidates"),
            F.size(secrets).alias("n_secrets"),
            secrets.alias("secrets"),
        )
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_score: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    path_col: str | None = "source",
) -> DataFrame:
    """Replace each secret with ``[SECRET]``, keeping all columns. Rows are deduplicated as in :func:`find_secrets`."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    secrets = score_candidates(docs, model, id_col, text_col, path_col).where(
        F.col("score") >= min_score
    )
    starts, ends = (
        F.sort_array(F.collect_list(F.col(name).cast("int")))
        for name in ("start_byte", "end_byte")
    )
    spans = secrets.groupBy("doc_id").agg(starts.alias("starts"), ends.alias("ends"))
    text = F.col("row")[text_col]
    redacted = F.when(F.isnull("starts"), text).otherwise(
        _redact_spans(sanitize_utf8(text), F.col("starts"), F.col("ends"))
    )
    docs_with_spans = lookup(
        wrap_rows(docs, id_col), materialize(spans, "secrets"), "doc_id"
    )
    return docs_with_spans.select(
        F.col("row").withField(f"`{text_col}`", redacted).alias("row")
    ).select("row.*")


def _aggregate_by_document(candidates: DataFrame, min_score: float) -> DataFrame:
    secret = F.when(
        F.col("score") >= min_score, F.struct("start", "end", "kind", "score")
    )
    secrets = F.sort_array(F.collect_list(secret)).alias("secrets")
    return candidates.groupBy("doc_id").agg(F.count("*").alias("candidates"), secrets)


def _redact_spans(text: Column, starts: Column, ends: Column) -> Column:
    """Replace each byte span with the redaction marker. Spans must be sorted and non-overlapping.

    Byte offsets are used because slicing by character would rescan the text from the start for every span.
    """

    def redact_bytes(data: Column) -> Column:
        gap_starts = F.array_prepend(ends, 0)
        gap_ends = F.array_append(starts, F.length(data))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, REDACTED)

    # Bind the bytes to a lambda argument so the cast is evaluated once rather than once per span.
    return F.transform(F.array(text.cast("binary")), redact_bytes)[0]


def _featurize_findings(words: list[str], batches: Batches) -> Batches:
    dictionary = Dictionary(words)
    for batch in batches:
        features = [
            extract_features(dictionary, **finding)
            for finding in batch.select(_FINDING_TEXT_COLUMNS).to_pylist()
        ]
        yield pa.record_batch(
            {
                "label": batch["label"],
                "features": pa.array(features, pa.list_(pa.float64())),
            }
        )


def _featurize_candidates(words: list[str], batches: Batches) -> Batches:
    dictionary = Dictionary(words)
    for batch in split_text_batches(batches):
        # Prefilter with Arrow's regex engine, which skips the many texts without candidates much faster than Python.
        has_candidate = pc.match_substring_regex(
            batch["text"], "|".join(PATTERNS.values())
        ).fill_null(False)
        rows = [
            {
                **match._asdict(),
                "doc_id": doc["doc_id"],
                "features": extract_features(
                    dictionary,
                    match.value,
                    match.before,
                    match.after,
                    doc["path"] or "",
                ),
            }
            for doc in batch.filter(has_candidate).to_pylist()
            for match in find_candidates(doc["text"])
        ]
        yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_FEATURES_SCHEMA)
