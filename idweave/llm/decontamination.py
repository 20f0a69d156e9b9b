"""Finding benchmark items in training text, even where some of their words were replaced.

A *spaced seed* hashes the tokens under the ones of a fixed mask and ignores those under its zeros
(Ma, Tromp and Li, "PatternHunter", 2002). The seeds of the benchmark are joined with those of the
corpus, and the tokens around each hit are compared. The masks are checked to be *lossless*: however
the substitutions fall, one mask steps over them, so the result equals that of comparing everything.

Before the join, a bit filter of bounded size discards the corpus seeds that no item has. It lets
every true hit through, so only the surroundings of likely hits are shuffled and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idweave.kernels.arrays import Batches, chunks
from idweave.llm.batches import byte_strings, flat_bytes, numbers, split_text_batches
from idweave.llm.frames import texts_by_id, sanitize_utf8, exclude_ids
from idweave.llm.words import ODD_MULTIPLIER, Words, splitmix64, split_terms
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize

# The filter has a 64-bit cell per seed, within these bounds: 512 kB to 32 MB.
_FEWEST_CELL_BITS, _MOST_CELL_BITS = 16, 22
# A seed sets three bits of its cell, named by its six-bit fields at these places.
_BIT_FIELDS = (40, 46, 52)
_HIT_BATCH_SIZE = 10_000
_SEED_SCHEMA = "doc_id long, length long, seed long, position long, surroundings binary"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, mark in enumerate(mask) if mark == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """When a document overlaps an item.

    Tokens are runs of letters and digits, in lower case. Laid side by side, some ``window`` tokens of
    both must be equal but for at most ``substitutions``. An item too short for that must occur
    whole, and one of under ``min_item_tokens`` is too short to tell from chance and is ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111101", "1011000111")
    min_item_tokens: int = 8

    def __post_init__(self) -> None:
        if any(
            set(mask) - set("01") or mask.strip("0") != mask or len(mask) > self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is ones and zeros, begins and ends with a one, and fits the window"
            )
        if self.min_item_tokens < min(map(len, self.masks)):
            raise ValueError(f"no mask fits an item of {self.min_item_tokens} tokens")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(f"the masks would miss substitutions at {replaced}")

    def lead(self) -> int:
        """How far before a seed a window that holds it can begin."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, contaminated, overlap_tokens, overlaps) for every document, given items (item_id, text).

    ``overlaps`` lists (start, end, item_id) in order: the stretches of the document, in tokens, that
    overlap an item. ``overlap_tokens`` counts the tokens within any of them.

    Null and empty texts overlap nothing, and with an empty benchmark no document is contaminated.
    Items with equal texts go by their least id. Documents without an id are left out, and of those
    that share one, the greatest text counts. Other columns are ignored.
    """
    texts = texts_by_id(docs, id_col, text_col).withColumn(
        "text", sanitize_utf8(F.col("text"))
    )
    items = benchmark.groupBy(sanitize_utf8(benchmark["text"]).alias("text"))
    items = items.agg(F.min(benchmark["item_id"].cast("long")).alias("doc_id"))
    item_seeds = materialize(
        items.mapInArrow(partial(_extract_seeds, rule, None), _SEED_SCHEMA)
        .filter(F.col("length") >= rule.min_item_tokens)
        .selectExpr(
            "seed",
            "doc_id AS item_id",
            "length AS item_length",
            "surroundings AS item_surroundings",
        )
        .distinct(),
        "item-seeds",
    )
    sieve = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    likely = materialize(
        texts.mapInArrow(partial(_extract_seeds, rule, sieve), _SEED_SCHEMA).drop(
            "length"
        ),
        "corpus-seeds",
    )
    stretches = (
        lookup(likely, item_seeds, "seed", "inner")
        .mapInArrow(
            partial(_verify, rule), "doc_id long, item_id long, start long, end long"
        )
        .groupBy("doc_id", "item_id")
        .agg(_merge_spans(F.collect_set(F.struct("start", "end"))).alias("stretches"))
        .select("doc_id", "item_id", F.inline("stretches"))
    )
    found = stretches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "item_id"))).alias(
            "overlaps"
        ),
        _merge_spans(F.collect_set(F.struct("start", "end"))).alias("covered"),
    )
    tokens = F.aggregate(
        "covered",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return texts.join(found, "doc_id", "left").select(
        "doc_id",
        F.col("overlaps").isNotNull().alias("contaminated"),
        F.coalesce(tokens, F.lit(0)).alias("overlap_tokens"),
        F.coalesce("overlaps", F.array()).alias("overlaps"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows, with all their columns, whose id :func:`find_contamination` does not call contaminated."""
    return exclude_ids(
        docs,
        id_col,
        find_contamination(docs, benchmark, rule, id_col, text_col).filter(
            "contaminated"
        ),
    )


def _merge_spans(spans: Column) -> Column:
    """Spans (start, end) in order, with those that touch joined. Starts and ends may be sorted apart for that."""
    paired = F.array(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        )
    )

    def join(both: Column) -> Column:
        starts, ends = both["starts"], both["ends"]
        opening = F.filter(
            starts,
            lambda start, place: F.coalesce(
                start > F.get(ends, place - 1), F.lit(True)
            ),
        )
        closing = F.filter(
            ends,
            lambda end, place: F.coalesce(end < F.get(starts, place + 1), F.lit(True)),
        )
        return F.zip_with(
            opening,
            closing,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    # Passing the sorted lists through a function's argument has them sorted once, not once per element.
    return F.transform(paired, join)[0]


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """A blocked Bloom filter of the seeds. A larger benchmark fills it more, which costs time but loses no hit."""
    size = 1 << min(max(seeds.count().bit_length(), _FEWEST_CELL_BITS), _MOST_CELL_BITS)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, CAST(shiftright(seed, {field}) & 63 AS INT))"
            for field in _BIT_FIELDS
        )
    )
    cells = (
        seeds.groupBy(F.col("seed").bitwiseAND(size - 1).alias("cell"))
        .agg(F.bit_or(bits).alias("bits"))
        .toArrow()
    )
    sieve = np.zeros(size, np.int64)
    sieve[numbers(cells["cell"])] = numbers(cells["bits"])
    return sieve


def _probe_bloom_filter(sieve: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The places of the seeds that the filter may hold."""
    cells = sieve[seeds & (len(sieve) - 1)]
    places = np.flatnonzero(cells)
    for field in _BIT_FIELDS:
        places = places[(cells[places] >> ((seeds[places] >> field) & 63)) & 1 == 1]
    return places


def _spaced_hashes(
    tokens: np.ndarray, masks: tuple[str, ...]
) -> Iterator[tuple[str, np.ndarray]]:
    """For each mask, its seed at every token that enough tokens follow."""
    for number, mask in enumerate(masks):
        seeds = np.full(max(len(tokens) - len(mask) + 1, 0), number, np.uint64)
        for offset in _mask_offsets(mask):
            seeds *= ODD_MULTIPLIER
            seeds += tokens[offset : offset + len(seeds)]
        yield mask, splitmix64(seeds).view(np.int64)


def _extract_seeds(
    rule: OverlapRule, sieve: Broadcast | None, batches: Batches
) -> Batches:
    """(doc_id, text) -> the seeds that pass the sieve, or all of them, each with the tokens around it."""
    for piece in split_text_batches(batches):
        words = split_terms(piece["text"])
        tokens, lengths = words.hashes(), words.counts()
        for mask, seeds in _spaced_hashes(tokens, rule.masks):
            places = (
                np.arange(len(seeds))
                if sieve is None
                else _probe_bloom_filter(sieve.value, seeds)
            )
            text = words.text_of(places)
            is_in_one_text = places + len(mask) <= words.bounds[text + 1]
            places = places[is_in_one_text]
            text = text[is_in_one_text]
            yield pa.record_batch(
                {
                    "doc_id": piece["doc_id"].take(text),
                    "length": lengths[text],
                    "seed": seeds[places],
                    "position": places - words.bounds[text],
                    "surroundings": _context_hashes(rule, words, tokens, places, text),
                }
            )


def _context_hashes(
    rule: OverlapRule,
    words: Words,
    tokens: np.ndarray,
    places: np.ndarray,
    text: np.ndarray,
) -> pa.Array:
    """The token hashes of every window that can hold each seed, with zeros beyond the ends of its text."""
    around = places[:, None] + np.arange(-rule.lead(), rule.window)
    is_inside = (around >= words.bounds[text, None]) & (
        around < words.bounds[text + 1, None]
    )
    hashes = tokens.take(around, mode="clip") * is_inside
    return byte_strings(
        hashes, np.arange(len(places) + 1) * hashes.shape[1] * hashes.itemsize
    )


def _verify(rule: OverlapRule, batches: Batches) -> Batches:
    """Hits -> the stretch from the first to the last equal token of the windows that meet the rule."""
    for chunk in chunks(batches, _HIT_BATCH_SIZE):
        (hits,) = chunk.combine_chunks().to_batches()
        own, items = (
            flat_bytes(hits[name])[0].view(np.uint64).reshape(len(hits), -1)
            for name in ("surroundings", "item_surroundings")
        )
        is_equal = (own == items) & (items != 0)
        needed = np.minimum(
            numbers(hits["item_length"]), rule.window - rule.substitutions
        )
        meets_rule = (
            sliding_window_view(is_equal, rule.window, axis=1).sum(axis=2)
            >= needed[:, None]
        )
        padded = np.pad(meets_rule, ((0, 0), (rule.window - 1, rule.window - 1)))
        counted = is_equal & sliding_window_view(padded, rule.window, axis=1).any(
            axis=2
        )
        first = numbers(hits["position"]) - rule.lead()
        stretches = {
            "doc_id": hits["doc_id"],
            "item_id": hits["item_id"],
            "start": first + counted.argmax(axis=1),
            "end": first + counted.shape[1] - counted[:, ::-1].argmax(axis=1),
        }
        yield pa.record_batch(stretches).filter(pa.array(meets_rule.any(axis=1)))
