"""Convert customer records to links between an account and the identifiers in its array columns.

:func:`record_edges` and :func:`record_vertices` are built-in converters for
:func:`~idweave.operators.graph.convert_source`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.functions.identifiers import ACCOUNT, DEVICE, EMAIL, PHONE
from idweave.operators.graph import build_link_edges, build_link_vertices


@dataclass(frozen=True)
class RecordLayout:
    """Column mapping for a record: the owner's type and column, and the array column for each identifier type."""

    owner_type: str
    owner_column: str
    lists: Mapping[str, str]


ACCOUNT_RECORDS = RecordLayout(
    ACCOUNT,
    "account_no",
    {PHONE: "phones", EMAIL: "emails", DEVICE: "devices.device_id"},
)


def records_to_links(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Explode records into one link per array element, from the record's owner to that element."""
    array_structs = [
        F.struct(F.lit(id_type).alias("right_type"), F.col(column).alias("elements"))
        for id_type, column in layout.lists.items()
    ]
    unpivoted = records.select(
        F.col(layout.owner_column).alias("left_value"),
        F.inline(F.array(*array_structs)),
    )
    return unpivoted.select(
        F.lit(layout.owner_type).alias("left_type"),
        "left_value",
        "right_type",
        F.explode("elements").alias("right_value"),
    )


def record_edges(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Build edges from the output of :func:`records_to_links`."""
    return build_link_edges(records_to_links(records, layout))


def record_vertices(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Build vertices from the output of :func:`records_to_links`."""
    return build_link_vertices(records_to_links(records, layout))
