"""Five-stage pipeline that turns raw documents into packed training sequences using :mod:`idweave.llm`.

Each stage takes (spark, docs, data directory) and processes the previous stage's output. All but the last
return the ``documents`` schema. The first stage drops null and empty texts, and the second drops null and
duplicate ids. Every stage still accepts such rows, and returns an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm.decontamination import drop_contaminated
from idweave.llm.jobs import END_ID, SEQUENCE_TOKENS, default_tokenizer
from idweave.llm.language import filter_by_language_score, train_language_model
from idweave.llm.near_duplicates import drop_near_duplicates
from idweave.llm.packing import pack_pieces
from idweave.llm.secret_examples import generate_synthetic_findings
from idweave.llm.secret_scan import REDACTED, redact_secrets, train_secret_model
from idweave.llm.tokens import tokenize_documents
from idweave.settings import session_settings
from idweave.sources.scratch import discard, scratch_scope
from idweave.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# The JVM and each Python worker hold several off-heap copies of Spark's default 64 MB Arrow batches.
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def _with_small_arrow_batches(stage: Stage) -> Stage:
    """Decorate a stage to set a small Arrow batch size for the rest of the session, unless one is already set."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
            spark.conf.set(_BATCH_BYTES_KEY, _BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_arrow_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is recognised by a model trained on the labelled documents in ``sf_dir``."""
    return filter_by_language_score(
        docs, train_language_model(read_table(spark, sf_dir, "documents"))
    )


@_with_small_arrow_batches
def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents transitively by 80% five-word shingle overlap, keeping the smallest id per group."""
    return drop_near_duplicates(docs)


@_with_small_arrow_batches
def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_small_arrow_batches
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars`` for texts that contain it."""
    masked = redact_secrets(docs, train_secret_model(generate_synthetic_findings(docs)))
    is_masked = F.contains("text", F.lit(REDACTED))
    return masked.withColumn(
        "n_chars", F.when(is_masked, F.length("text")).otherwise(F.col("n_chars"))
    )


@_with_small_arrow_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and best-fit pack documents, returning (doc_id, piece, start, length, ids, sequence_id, offset)."""
    return pack_pieces(
        tokenize_documents(docs, default_tokenizer(), SEQUENCE_TOKENS, END_ID),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_overlaps),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    Session settings are restored afterwards.
    """
    batch_settings = {
        _BATCH_BYTES_KEY: spark.conf.get(_BATCH_BYTES_KEY, str(_BATCH_BYTES))
    }
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with session_settings(spark, batch_settings), scratch_scope(
            spark
        ) as save_result:
            result = save_result(stage(spark, docs, sf_dir), name)
        discard(docs)
        docs = result
    return docs
