"""Column expressions for identifiers: a type and a value, such as ``phone`` and ``+9990123456789``.

Internally, an identifier is represented by its *key*, the string ``type::value``. A valid type
contains no colon, so a key maps to exactly one identifier and can be split back into its parts.
Unlike hashes, keys cannot collide, regardless of the number of identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

KEY_SEPARATOR = "::"
NODE_ID_BITS = 53

ACCOUNT = "account"
DEVICE = "device"
EMAIL = "email"
LOGIN = "login"
NAME = "name"
PHONE = "phone"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_complete(id_type: ColumnOrName, id_value: ColumnOrName) -> Column:
    """Return a predicate for identifiers whose type and value are neither null nor empty."""
    return (as_column(id_type) != "") & (as_column(id_value) != "")


def is_usable(id_type: ColumnOrName, id_value: ColumnOrName) -> Column:
    """Return a predicate for complete identifiers whose key is unambiguous."""
    return is_complete(id_type, id_value) & ~as_column(id_type).contains(":")


def identifier_key(id_type: ColumnOrName, id_value: ColumnOrName) -> Column:
    """Build the key ``type::value``; null if either part is null."""
    return F.concat(id_type, F.lit(KEY_SEPARATOR), id_value)


def usable_key(
    id_type: ColumnOrName = "id_type", id_value: ColumnOrName = "id_value"
) -> Column:
    """The key of a usable identifier, and null for any other, so that it matches nothing."""
    return F.when(is_usable(id_type, id_value), identifier_key(id_type, id_value))


def key_type(key: ColumnOrName) -> Column:
    """Extract the identifier type from a key."""
    return F.substring_index(key, KEY_SEPARATOR, 1)


def key_value(key: ColumnOrName) -> Column:
    """Extract the identifier value from a key. The value may itself contain the separator."""
    return F.substr(key, F.instr(key, KEY_SEPARATOR) + len(KEY_SEPARATOR))


def key_parts(key: ColumnOrName, prefix: str = "id") -> list[Column]:
    """Split a key into the columns ``<prefix>_type`` and ``<prefix>_value``."""
    return [
        key_type(key).alias(f"{prefix}_type"),
        key_value(key).alias(f"{prefix}_value"),
    ]


def key_order(key: ColumnOrName) -> Column:
    """Return a struct that sorts by (type, value), with the original key in its ``key`` field.

    Raw keys sort differently when one type is a prefix of another.
    """
    return F.struct(key_type(key).alias("id_type"), as_column(key).alias("key"))


def pair_parts(
    left_key: ColumnOrName = "src", right_key: ColumnOrName = "dst"
) -> list[Column]:
    """Split two keys into ``a_type, a_value, b_type, b_value``, with the smaller identifier as ``a``."""
    sort_keys = key_order(left_key), key_order(right_key)
    return [
        *key_parts(F.least(*sort_keys)["key"], "a"),
        *key_parts(F.greatest(*sort_keys)["key"], "b"),
    ]


def key_hash(key: ColumnOrName) -> Column:
    """Return a 64-bit hash of a key."""
    return F.xxhash64(key)


def node_id(key: ColumnOrName) -> Column:
    """Hash a key to a non-negative 53-bit integer, which other systems can represent exactly even as a double."""
    return F.shiftrightunsigned(key_hash(key), 64 - NODE_ID_BITS)


def key_digest(key: ColumnOrName) -> Column:
    """Return the lowercase MD5 hex digest of a key's UTF-8 bytes. Identity IDs use this format."""
    return F.md5(key)


def number_digest(number: ColumnOrName) -> Column:
    """Return the lowercase MD5 hex digest of a bigint's eight bytes in little-endian order."""
    hex_digits = F.lpad(F.hex(as_column(number).cast("bigint")), 16, "0")
    return F.md5(
        F.unhex(
            F.concat(*(F.substring(hex_digits, start, 2) for start in range(15, 0, -2)))
        )
    )
