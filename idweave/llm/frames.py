"""DataFrame helpers shared by several operators. All of them avoid collisions with the caller's column names."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.llm.batches import text_slices
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum ``value_col`` per id, preserving all columns.

    Duplicates are rare, so only the ids are shuffled to check for them.
    """
    valid_df = df.filter(df[id_col].isNotNull())
    duplicate_ids = (
        valid_df.groupBy(valid_df[id_col].alias("doc_id"))
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if not duplicate_ids.count():
        return valid_df
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    wrapped = wrap_rows(valid_df, id_col)
    max_row = F.max_by(
        "row", F.struct(F.col("row")[value_col], F.xxhash64(F.to_json("row")))
    ).alias("row")
    deduplicated = (
        lookup(wrapped, duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return (
        lookup(wrapped, duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return (doc_id, text) deduplicated with :func:`deduplicate_by_id`. Ids are cast to long."""
    texts = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        docs[text_col].cast("string").alias("text"),
    )
    return deduplicate_by_id(texts, "doc_id", "text")


def wrap_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Return (doc_id, row) with each input row wrapped in a struct. Unwrap it with ``select("row.*")``."""
    return df.select(df[id_col].alias("doc_id"), F.struct("*").alias("row"))


def exclude_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` against ``ids.doc_id``. Avoids shuffling ``df`` if ``ids`` is small enough to broadcast."""
    excluded_ids = materialize(ids.select("doc_id"), "unwanted-ids")
    return lookup(wrap_rows(df, id_col), excluded_ids, "doc_id", "left_anti").select(
        "row.*"
    )


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark accepts them, but Arrow rejects them."""
    return F.make_valid_utf8(text.cast("string"))


def apply_text_kernel(
    text: Column, kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply an Arrow kernel to a text column in chunks of about 1 MB. Individual texts are never split."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    # Mark the UDF nondeterministic, or Spark evaluates it twice: for a filter on its result and for the projection.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitize_utf8(text))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by content hash. Intended for model fitting.

    Rows are counted and downsampled first. Otherwise every partition would send ``max_rows`` rows to the final task.
    """
    sample_hash = _uniform_hash(*df.columns)
    return (
        df.filter(sample_hash * df.count() < 2 * max_rows)
        .distinct()
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def sample_per_class(
    df: DataFrame, label_col: str, key_col: str, max_rows: int, max_classes: int
) -> DataFrame:
    """Return a stratified sample of up to ``max_rows`` rows from the ``max_classes`` most frequent labels.

    Each label gets an equal quota, which small classes may not fill. Rows are sampled by a hash of ``key_col``,
    so the result does not depend on partitioning. Intended for model fitting.
    """
    class_counts = (
        df.groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .take(max_classes)
    )
    if not class_counts:
        return df.limit(0)
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, count in class_counts
            for value in (label, max_rows / len(class_counts) / count)
        )
    )
    return (
        df.filter(_uniform_hash(key_col) < fractions[F.col(label_col)])
        .orderBy(F.xxhash64(F.lit(1), key_col), key_col, label_col)
        .limit(max_rows)
    )


def _uniform_hash(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53
