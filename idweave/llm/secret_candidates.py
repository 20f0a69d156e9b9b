"""Detect candidate secrets with regular expressions and extract their classifier features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise, product
from math import log2
from typing import NamedTuple
from zlib import crc32

import ahocorasick

CONTEXT_CHARACTERS = 64

# Ordered most specific first; group 1 captures the candidate. Each pattern behaves the same in Python and Arrow.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]{40,})",
    "url_password": r"://[^\s:/@]{1,64}:([^\s/@]{4,128})@",
    "assigned": (
        r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|key|credentials?)"
        r"""["']? {0,3}[:=] {0,3}["']?([^\s"',;]{6,})"""
    ),
    "token": r"([A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
}
# Prefixes of JSON Web Tokens and of API keys issued by widely used services.
ISSUER_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "ghp_",
    "github_pat_",
    "glpat-",
    "npm_",
    "sk-",
    "sk_live_",
    "xox",
)

# (positive, negative) keyword sets for a candidate's surrounding text and for its file path.
_NEIGHBOUR_CUES = (
    set(
        "access api apikey auth bearer credential key passphrase passwd password private pwd secret token".split()
    ),
    set(
        "checksum commit digest etag example hash id image integrity md5 revision sample sha1 sha256 uuid".split()
    ),
)
_PATH_CUES = (
    set(
        "conf config credentials deploy env ini prod production secrets settings yaml yml".split()
    ),
    set(
        "doc docs example examples fixtures lock md readme sample test tests vendor".split()
    ),
)
_HASHED_WORDS = 8
_CHARACTER_CLASSES = "aA0."
_CLASS_OF_BYTE = "".join(
    "a" if byte.islower() else "A" if byte.isupper() else "0" if byte.isdigit() else "."
    for byte in (bytes([value]) for value in range(256))
).encode()


class Candidate(NamedTuple):
    """A potential secret with its character offsets, UTF-8 byte offsets and surrounding context."""

    kind: str
    start: int
    end: int
    start_byte: int
    end_byte: int
    value: str
    before: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield non-overlapping candidates in text order. Earlier patterns take precedence when matches overlap."""
    prev_end = end_byte = 0
    for start, end, kind in sorted(_spans(text)):
        value = text[start:end]
        start_byte = end_byte + len(text[prev_end:start].encode())
        prev_end = end
        end_byte = start_byte + len(value.encode())
        before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
        after = text[end : end + CONTEXT_CHARACTERS]
        yield Candidate(kind, start, end, start_byte, end_byte, value, before, after)


def _spans(text: str) -> Iterator[tuple[int, int, str]]:
    matched_mask = bytearray(len(text))
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if 1 not in matched_mask[start:end]:
                matched_mask[start:end] = b"\1" * (end - start)
                yield start, end, kind


class Dictionary:
    """An Aho-Corasick matcher over known words, used to measure how much of a string is natural language."""

    def __init__(self, words: Iterable[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in {
            *words,
            *(
                cue
                for cues in (*_NEIGHBOUR_CUES, *_PATH_CUES)
                for cue in cues
                if len(cue) > 2
            ),
        }:
            self._automaton.add_word(word)
        self._automaton.make_automaton()

    def coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words, ignoring case."""
        lowercased = value.lower()
        covered = bytearray(len(lowercased))
        for last_index, length in self._automaton.iter(lowercased):
            covered[last_index + 1 - length : last_index + 1] = b"\1" * length
        return covered.count(1) / max(len(lowercased), 1)


def extract_features(
    dictionary: Dictionary, value: str, before: str, after: str, path: str
) -> list[float]:
    """Build a feature vector from a candidate's length, character statistics, dictionary coverage, context and path."""
    preceding = _words(before)[-3:]
    following = _words(after)[:2]
    return [
        len(value),
        *_character_features(value),
        dictionary.coverage(value),
        float(value.startswith(ISSUER_PREFIXES)),
        float(before.rstrip("\"' ").endswith(("=", ":"))),
        float(after.startswith("@")),
        *_word_features(preceding, _NEIGHBOUR_CUES),
        *_word_features(following, _NEIGHBOUR_CUES),
        *_word_features(_words(path), _PATH_CUES),
    ]


def _character_features(value: str) -> list[float]:
    data = value.encode()
    size = max(len(data), 1)
    classes = data.translate(_CLASS_OF_BYTE).decode()
    transitions = Counter(pairwise(classes))
    byte_deltas = Counter(next_byte - byte for byte, next_byte in pairwise(data))
    counts = [
        *(transitions[pair] for pair in product(_CHARACTER_CLASSES, repeat=2)),
        sum(
            count
            for (from_class, to_class), count in transitions.items()
            if from_class != to_class
        ),
        byte_deltas[0],
        byte_deltas[1],
        len(data.translate(None, b"0123456789abcdefABCDEF")),
        len(data.translate(None, b"aeiouAEIOU")),
    ]
    entropy = -sum(
        count / size * log2(count / size) for count in Counter(data).values()
    )
    return [*(count / size for count in counts), entropy]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _word_features(words: list[str], cue_sets: Iterable[set[str]]) -> list[float]:
    """Return one match flag per cue set, plus a hashed bag of words that lets the model learn additional cues."""
    buckets = {crc32(word.encode()) % _HASHED_WORDS for word in words}
    flags = [not cues.isdisjoint(words) for cues in cue_sets] + [
        bucket in buckets for bucket in range(_HASHED_WORDS)
    ]
    return list(map(float, flags))
