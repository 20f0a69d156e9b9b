"""Column expressions for parsing link metadata: label tags and JSON attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.identifiers import ColumnOrName

_TAG = "[^, ](?:[^,]*[^, ])?"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def label_tags(label: ColumnOrName) -> Column:
    """Split a comma-separated label into distinct, non-empty tags with surrounding spaces trimmed."""
    return F.array_distinct(F.regexp_extract_all(label, F.lit(_TAG), 0))


def string_entries(json_text: ColumnOrName) -> Column:
    """Extract a JSON object's top-level string entries as an array of struct(name, value); null for other input.

    ``from_json`` coerces numbers to strings and ignores trailing content. To work around this, every
    string is prefixed with ``s`` to distinguish it from other values, and a sentinel is appended after
    the object. The parser reaches the sentinel only if the entire input is well-formed.
    """
    marked = F.concat(
        F.lit("["),
        F.regexp_replace(json_text, _JSON_STRING, '"s$1"'),
        F.lit(',{"end":null}]'),
    )
    parsed = F.from_json(marked, "array<map<string,string>>", _STRICT_JSON)

    def extract_entries(objects: Column) -> Column:
        fields = F.get(objects, 0)
        names = F.filter(
            F.array_distinct(F.map_keys(fields)),
            lambda name: fields[name].startswith("s"),
        )
        entries = F.transform(
            names,
            lambda name: F.struct(
                _strip_marker(name, "name"), _strip_marker(fields[name], "value")
            ),
        )
        return F.when(F.map_contains_key(F.get(objects, 1), "end"), entries)

    # Wrap in a single-element array so Spark parses the JSON once, however often the result is referenced.
    return F.transform(F.array(parsed), extract_entries)[0]


def _strip_marker(text: Column, alias: str) -> Column:
    return F.substr(text, F.lit(2)).alias(alias)
