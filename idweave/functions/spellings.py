"""Identifier normalization: a *normalized* form that is safe to merge on, and a *loose* form that only suggests matches."""

from __future__ import annotations

import unicodedata
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.identifiers import PHONE, ColumnOrName, as_column

# Maps each uppercase or accented Latin, Greek or Cyrillic letter to its lowercase, unaccented base letter.
_PLAIN_LETTERS = {
    letter: plain
    for letter in map(chr, range(0x41, 0x500))
    if letter.isalpha()
    and (plain := unicodedata.normalize("NFD", letter.lower())[0]) != letter
}


def normalize_text(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and lowercase A-Z, leaving all other characters unchanged."""
    return _translate_if(F.trim(text), "[A-Z]", ascii_uppercase, ascii_lowercase)


def normalize_value(id_type: ColumnOrName, id_value: ColumnOrName) -> Column:
    """Normalize an identifier value: keep only digits for phone numbers, otherwise apply :func:`normalize_text`."""
    return F.when(normalize_text(id_type) == PHONE, extract_digits(id_value)).otherwise(
        normalize_text(id_value)
    )


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]", "")


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lowercase text and strip accents, handling both precomposed characters and combining marks."""
    letters = "".join(_PLAIN_LETTERS)
    replacements = "".join(_PLAIN_LETTERS.values())
    folded = _translate_if(as_column(text), r"[A-Z\P{ASCII}]", letters, replacements)
    return F.regexp_replace(folded, r"\p{InCombiningDiacriticalMarks}", "")


def _translate_if(
    text: Column, pattern: str, letters: str, replacements: str
) -> Column:
    """Apply ``translate`` only to text matching ``pattern``, because its per-character processing is slow."""
    return F.when(
        text.rlike(pattern), F.translate(text, letters, replacements)
    ).otherwise(text)
