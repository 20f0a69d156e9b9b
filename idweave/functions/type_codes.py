"""Dictionary codes of identifier types, packed into a bit field of a bigint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.identifiers import ColumnOrName, as_column

# The code occupies bits 1 to 10. Code 0 means the type is not in the dictionary.
FIRST_BIT = 1
MAX_CODE = 1023


def pack_code(code: ColumnOrName) -> Column:
    """Pack a code into its bit field in a bigint, leaving all other bits zero. A null code packs as 0."""
    return F.shiftleft(F.coalesce(as_column(code).cast("bigint"), F.lit(0)), FIRST_BIT)


def unpack_code(packed: ColumnOrName) -> Column:
    """Extract the code from a packed bigint, ignoring all other bits."""
    return F.shiftright(packed, FIRST_BIT).bitwiseAND(MAX_CODE)
