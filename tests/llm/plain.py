"""Pure-Python reference implementations of the corpus operators, and synthetic test data helpers."""

import random
import re
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import pyarrow as pa

from tests import brute_force

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Ünï çödé 数字 😀",
    "x" * 70_000,
    "same " * 3000,
]
# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row found count group size step total seed anchor score path hot_key_slice".split()
)


def generate_words(seed, count, vocabulary=5000):
    """Return a reproducible list of random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def replace_random_words(words, seed, num_edits):
    """Return a copy of ``words`` with ``num_edits`` random positions replaced by unique words."""
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}x{pos}" if pos in positions else word
        for pos, word in enumerate(words)
    ]


def make_documents_df(spark, texts, ids=None):
    """Build a (doc_id, text) DataFrame in at most three partitions, with extra columns to test name collisions."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array([name] * len(texts), pa.string())
            for name in ("source", *CONFLICTING_COLUMNS)
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def words_of(text):
    return (
        text if isinstance(text, list) else re.findall(r"[^\x20\x09-\x0D]+", text or "")
    )


def shingles(text, shingle_size):
    words = [
        re.sub("[A-Z]", lambda match: match[0].lower(), word) for word in words_of(text)
    ]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def near_duplicates(texts, shingle_size, threshold_pct=80):
    """Return {(doc_id, n_shingles, component_id, kept)} for {doc_id: text}, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [(doc_id, doc_id) for doc_id in shingle_sets]
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        num_shared = len(left & right)
        if num_shared and 100 * num_shared >= threshold_pct * (
            len(left) + len(right) - num_shared
        ):
            edges.append((left_id, right_id))
    groups = brute_force.components(edges)
    return {
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for group in groups
        for doc_id in group
    }


def find_repeated_spans(texts, window_size):
    """Return {doc_id: (words, positions to remove)}, marking every window already seen in a lower doc_id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        starts = [start for start, window in enumerate(windows) if window in seen]
        result[doc_id] = words, {
            start + offset for start in starts for offset in range(window_size)
        }
        seen.update(windows)
    return result


def overlapping_tokens(text, item, window=13, substitutions=2, min_item_tokens=8):
    """Return the token positions in ``text`` that overlap a benchmark item, checking every alignment."""
    text_tokens, item_tokens = (
        re.findall(r"[^\W_]+", " ".join(words_of(value)).lower())
        for value in (text, item)
    )
    if len(item_tokens) < min_item_tokens:
        return set()
    alignments = defaultdict(list)
    for pos, token in enumerate(text_tokens):
        for item_pos in (
            i for i, item_token in enumerate(item_tokens) if item_token == token
        ):
            alignments[pos - item_pos].append(pos)
    min_matches = min(window - substitutions, len(item_tokens))
    spans = (
        span
        for matches in alignments.values()
        for span in zip(matches, matches[min_matches - 1 :])
    )
    return {
        pos
        for first, last in spans
        if last - first < window
        for pos in range(first, last + 1)
    }


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(remaining_capacities, length)
        insort(
            remaining_capacities,
            (
                remaining_capacities.pop(index)
                if index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)
