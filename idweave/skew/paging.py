"""Size validation and pagination for results that collect a whole group into one row.

Spark cannot hold a row larger than 2 GB, so the value sizes are summed before collecting, and a
group that exceeds :func:`~idweave.settings.max_row_bytes` fails the job. Splitting groups into
*pages* is opt-in, and adds a page number to every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.errors import RowTooLarge
from idweave.settings import MAX_ROW_BYTES_KEY, max_row_bytes, min_split_rows
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize


def validate_row_size(
    elements: DataFrame, key: str, size: Column, hint: str, name: Column | None = None
) -> None:
    """Raise :class:`RowTooLarge` if the total ``size`` of the elements of any key exceeds the row size limit.

    The error identifies the group by the ``name`` aggregate if given, otherwise by its key. If an initial
    scan shows that all elements together fit in one row, the per-group check and its shuffle are skipped.
    """
    limit = max_row_bytes(elements.sparkSession)
    if (elements.agg(F.sum(size)).first()[0] or 0) <= limit:
        return
    oversized = (
        elements.groupBy(key)
        .agg(F.sum(size).alias("bytes"))
        .filter(F.col("bytes") > limit)
    )
    if largest := oversized.orderBy(F.desc("bytes")).first():
        group_name = (
            largest[key]
            if name is None
            else elements.filter(F.col(key) == largest[key]).agg(name).first()[0]
        )
        raise RowTooLarge(
            f"{group_name} needs a row of {largest.bytes} bytes, beyond {MAX_ROW_BYTES_KEY}; {hint}"
        )


def assign_pages(
    elements: DataFrame,
    key: str,
    value_columns: Sequence[str],
    size: Column,
    max_bytes: int,
) -> DataFrame:
    """Add a ``page`` column to distinct elements, so that no multi-element page exceeds ``max_bytes`` in ``size``.

    A group within the limit is page 0. A larger group is hash-partitioned into bounded slices, and each slice
    is split wherever its cumulative size crosses a multiple of half the limit. Elements larger than that sort
    first and count as exactly half the limit, so each gets its own page. Page numbers may have gaps.
    """
    half_limit = max(max_bytes // 2, 1)
    num_slices = F.ceil(F.count("*") / min_split_rows(elements.sparkSession)).alias(
        "slices"
    )
    group_sizes = elements.groupBy(key).agg(F.sum(size).alias("bytes"), num_slices)
    oversized = materialize(
        group_sizes.filter(F.col("bytes") > max_bytes).drop("bytes"), "oversized-groups"
    )
    sliced = lookup(elements, oversized, key, "inner").withColumn(
        "slice", F.pmod(F.xxhash64(*value_columns), "slices")
    )
    capped_size = F.least(size, F.lit(half_limit))
    offset = (
        F.sum(capped_size).over(
            Window.partitionBy(key, "slice").orderBy(size.desc(), *value_columns)
        )
        - capped_size
    )
    page = (F.floor(offset / half_limit) * F.col("slices") + F.col("slice")).cast("int")
    single_page_elements = lookup(elements, oversized, key, "left_anti").withColumn(
        "page", F.lit(0)
    )
    return single_page_elements.unionByName(
        sliced.withColumn("page", page).drop("slice", "slices")
    )
