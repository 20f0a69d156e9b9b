"""Read WARC files in parallel by byte range, without mistaking records embedded in payloads for real ones.

A task that starts mid-file cannot distinguish a top-level record from an embedded copy. That requires
following the chain of record lengths from the start of the file, so reading takes three steps:

1. Each task finds every *candidate* record in its split and the offset of its successor, then follows
   these pointers to find where each candidate's chain exits the split.
2. Across splits, pointer jumping marks the candidates reachable from the start of the file. The number
   of iterations is logarithmic in the split count of the largest file. Only offsets are shuffled.
3. Each task reads from its single marked candidate to the end of its split.
"""

from __future__ import annotations

import re
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from idweave.kernels.arrays import Batches
from idweave.llm.warc_files import open_range
from idweave.llm.warc_records import (
    GZIP_MAGIC,
    VERSION_MAGIC,
    iter_records,
    split_http,
    find_next_record_offset,
)
from idweave.sources.scratch import materialize, scratch_scope, replace_materialized

_SPLITS_PER_TASK = 16
_CANDIDATE_SCHEMA = pa.schema(
    {"path": pa.string(), **dict.fromkeys(["offset", "successor", "exit"], pa.int64())}
)
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(RuntimeError):
    """Raised when the chain of valid records stops before the end of the file."""


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 4 << 20, salvage: bool = False
) -> DataFrame:
    """Read every record in a file, folder or glob as (path, offset, record_type, headers, http_headers, payload).

    Files must be named ``*.warc``, or ``*.warc.gz`` with one gzip member per record. Header names are
    lowercased. Empty files and folders yield no records. A truncated or corrupt file raises
    :class:`CorruptArchiveError` before any record is read; with ``salvage``, the records preceding the
    corruption are returned instead.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    with scratch_scope(spark) as keep:
        files = materialize(
            listing.where("length > 0").selectExpr(
                "_metadata.file_path AS path", "length"
            ),
            "files",
        )
        split_count = F.ceil(F.col("length") / split_bytes)
        total_splits, max_file_splits = (
            count or 1
            for count in files.agg(F.sum(split_count), F.max(split_count)).first()
        )
        num_tasks = max(
            ceil(total_splits / _SPLITS_PER_TASK),
            min(total_splits, 2 * spark.sparkContext.defaultParallelism),
        )

        starts = F.explode(
            F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
        )
        splits = files.select("path", starts.alias("start")).repartition(num_tasks)
        candidates = splits.mapInArrow(
            partial(_scan_splits, split_bytes), from_arrow_schema(_CANDIDATE_SCHEMA)
        )
        entry_points = keep(
            _find_split_entry_points(
                materialize(candidates, "candidates"), max_file_splits
            ),
            "chain",
        )
        if not salvage:
            _validate_complete_files(files, entry_points)
    return entry_points.repartition(num_tasks).mapInArrow(
        _read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def _scan_splits(split_bytes: int, batches: Batches) -> Batches:
    """Yield the candidates starting in each (path, start) split. ``exit`` is where a chain leaves the split or breaks."""
    for batch in batches:
        for path, start in zip(*batch.to_pydict().values()):
            is_gzip = path.endswith(".gz")
            magic = GZIP_MAGIC if is_gzip else VERSION_MAGIC
            length = split_bytes + len(magic) - 1
            with open_range(path, start, start + length) as read:
                magic_offsets = (
                    start + match.start()
                    for match in re.finditer(re.escape(magic), read(start, length))
                )
                links = [
                    (offset, successor)
                    for offset in magic_offsets
                    if (successor := find_next_record_offset(read, offset, is_gzip))
                ]
            if links:
                offsets, successors = np.array(links).T
                exits = successors[_find_chain_ends(offsets, successors)]
                yield pa.record_batch(
                    [[path] * len(links), offsets, successors, exits],
                    schema=_CANDIDATE_SCHEMA,
                )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of the last candidate in each candidate's chain."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    last_indices = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        last_indices = last_indices[last_indices]
    return last_indices


def _find_split_entry_points(candidates: DataFrame, max_file_splits: int) -> DataFrame:
    """Return (path, offset, exit) for the first candidate in each split that is reachable from offset 0.

    After ``n`` iterations, ``target`` is ``2**n`` splits ahead, and all entry points closer than that to the start are marked.
    """
    join_keys = ["path", "offset"]
    entry_offsets = candidates.select(
        "path", F.explode(F.array("exit", F.lit(0))).alias("offset")
    ).distinct()
    hops = candidates.join(entry_offsets, join_keys).selectExpr(
        *join_keys, "exit", "exit AS target", "offset = 0 AS reached"
    )
    hops = materialize(hops, "hops")
    for _ in range((max_file_splits - 1).bit_length()):
        reachable = hops.where("reached AND target IS NOT NULL").selectExpr(
            "path", "target AS offset", "true AS marked"
        )
        next_hops = hops.selectExpr("path", "offset AS target", "target AS further")
        # Give finished chains distinct dummy join keys to avoid skew from null targets.
        joined = hops.withColumn("target", F.coalesce("target", -1 - F.col("offset")))
        joined = joined.join(reachable, join_keys, "left").join(
            next_hops, ["path", "target"], "left"
        )
        columns = (
            "exit",
            "further AS target",
            "reached OR marked IS NOT NULL AS reached",
        )
        hops = replace_materialized(
            hops, joined.selectExpr(*join_keys, *columns), "hops"
        )
    return hops.where("reached").select(*join_keys, "exit")


def _validate_complete_files(files: DataFrame, entry_points: DataFrame) -> None:
    end_offsets = files.withColumn("exit", F.lit(0)).unionByName(
        entry_points.select("path", "exit"), allowMissingColumns=True
    )
    end_offsets = end_offsets.groupBy("path").agg(
        F.max("exit").alias("end"), F.max("length").alias("length")
    )
    corrupt_file = end_offsets.where("end < length").orderBy("path").first()
    if corrupt_file:
        raise CorruptArchiveError(
            f"no intact record at byte {corrupt_file.end} of {corrupt_file.path}"
        )


def _read_splits(batches: Batches) -> Batches:
    for batch in batches:
        for path, start, end in zip(*batch.to_pydict().values()):
            with open_range(path, start, end) as read:
                rows = [
                    (
                        path,
                        offset,
                        fields.get("warc-type"),
                        fields,
                        *split_http(fields, block),
                    )
                    for offset, fields, block in iter_records(
                        read, start, end, path.endswith(".gz")
                    )
                ]
            yield pa.record_batch(
                [pa.array(*column) for column in zip(zip(*rows), _RECORD_SCHEMA.types)],
                schema=_RECORD_SCHEMA,
            )
