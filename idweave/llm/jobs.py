"""End-to-end jobs that run the corpus operators on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.llm.chat import format_chats
from idweave.llm.decontamination import find_contamination
from idweave.llm.language import language_of, train_language_model
from idweave.llm.near_duplicates import Similarity, find_near_duplicates
from idweave.llm.packing import pack_pieces
from idweave.llm.search import top_k
from idweave.llm.secret_examples import generate_synthetic_findings
from idweave.llm.secret_scan import find_secrets, train_secret_model
from idweave.llm.substrings import remove_repeated_passages
from idweave.llm.tokens import tokenize_documents
from idweave.llm.toxicity import predict_toxicity, train_toxicity_model
from idweave.llm.warc_pages import records_to_pages, write_pages
from idweave.llm.warc_reader import read_warc
from idweave.sources.scratch import scratch_path
from idweave.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file for packing, located under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` is in the given fold, assigned deterministically by the CRC-32 of the id string."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the exact top-k neighbours of each embedding whose id is a multiple of ``query_every``.

    Each component x is quantized to floor(256 * x), and scores are inner products of the quantized vectors.
    Columns: query_id, rank, vec_id, score.
    """

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(256 * component.cast("double"))
        )

    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, percent: int = 80
) -> DataFrame:
    """Cluster near-duplicate documents and mark the lowest id in each cluster as kept.

    Columns: doc_id, n_shingles, component_id, kept.
    """
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words, percent)
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that share a 13-gram with each document, allowing up to two word substitutions.

    Columns: doc_id, contaminated, overlap_tokens, overlaps.
    """
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, and read the records back.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    output_dir = output or scratch_path(spark, "archives")
    write_pages(read_table(spark, data_dir, "pages"), output_dir)
    pages = records_to_pages(read_warc(spark, output_dir))
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack them into 4,096-token sequences, splitting only longer documents.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_documents(
        docs, tokenizer_file or default_tokenizer(), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with one fifth of the documents held out from training.

    Columns: doc_id, held_out, lang_pred, score.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    prediction = language_of(
        F.col("text"), train_language_model(docs.filter(~is_held_out))
    )
    scored = docs.select("doc_id", prediction.alias("found"))
    return scored.select("doc_id", is_held_out.alias("held_out"), "found.*")


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its role order.

    Columns: conv_id, part, n_parts, n_turns, merges, relabels, insertions, cost, roles, assistant_spans, text.
    """
    return format_chats(read_table(spark, data_dir, "conversations"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document using a forest classifier trained on synthetic findings.

    Columns: doc_id, n_candidates, n_secrets, secrets.
    """
    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, train_secret_model(generate_synthetic_findings(docs)))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and summarize the result.

    Columns: doc_id, n_words, n_removed, kept_sha256.
    """
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document for toxicity, with one third of the labels held out from training.

    Columns: doc_id, held_out, score, predicted.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        predict_toxicity(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


JOBS = (
    nearest_vectors,
    near_duplicate_groups,
    benchmark_overlaps,
    archive_pages,
    pack_documents,
    identify_languages,
    format_conversations,
    scan_secrets,
    cut_repeated_passages,
    score_toxicity,
)
