"""A skew-aware many-to-one join for data where one key accounts for a large share of the rows.

Identity data always has hot keys, such as a placeholder device on a third of all links and the giant
identity that it creates. Aggregations handle them with map-side combining. Joins do not, so
every join whose many side can have a hot key goes through :func:`lookup`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.settings import shuffle_partitions, min_split_rows
from idweave.sources.sizes import fits_broadcast

# Any key outside the top 1,000 has under 0.1% of the rows, and is joined without salting.
MAX_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_SALT = 50
_SALT_COLUMN = "hot_key_slice"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``table`` with few rows per key.

    Equivalent to ``rows.join(table, on, how)`` for an inner, left, semi or anti join. The table is
    broadcast if its files show that it is within the session's broadcast threshold. Otherwise the
    hot keys are salted, and only the table rows for those keys are replicated.

    Detecting hot keys takes an extra scan of the key columns of ``rows``. If ``rows`` is expensive to
    compute, pass a cheaper DataFrame with the same keys as ``keyed_like``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    salt_counts = _hot_keys(rows if keyed_like is None else keyed_like, keys)
    return (
        _salted_join(rows, table, keys, how, salt_counts)
        if salt_counts
        else rows.join(table, keys, how)
    )


def lookup_endpoints(
    edges: DataFrame, nodes: DataFrame, how: str = "left"
) -> DataFrame:
    """Join both endpoints of each edge to ``nodes``, adding each node column ``x`` as ``src_x`` and ``dst_x``."""
    joined = edges
    for endpoint in ("src", "dst"):
        renamed = nodes.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        joined = lookup(joined, renamed, endpoint, how, keyed_like=edges)
    return joined


def _hot_keys(rows: DataFrame, keys: list[str]) -> dict[int, int]:
    """Return the number of salts per key hash, for keys with enough rows for at least two salts.

    The counts are estimated from a sample. They affect only the row distribution, never the join result.
    """
    spark = rows.sparkSession
    samples_per_salt = min(_SAMPLED_ROWS_PER_SALT, min_split_rows(spark))
    max_salts = 4 * shuffle_partitions(spark)
    top_keys = (
        rows.select(F.xxhash64(*keys).alias("key_hash"))
        .sample(samples_per_salt / min_split_rows(spark), seed=0)
        .groupBy("key_hash")
        .count()
        .filter(F.col("count") >= 2 * samples_per_salt)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        key_hash: min(ceil(count / samples_per_salt), max_salts)
        for key_hash, count in top_keys
    }


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    salt_counts: dict[int, int],
) -> DataFrame:
    # Equal numbers of different widths hash differently, so cast both sides to the key types of ``rows``.
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in keys))
    salt_count_map = F.create_map(*map(F.lit, chain.from_iterable(salt_counts.items())))
    num_salts = F.when(key_hash.isin(*salt_counts), salt_count_map[key_hash]).otherwise(
        1
    )
    # The partition id spreads duplicate rows across salts. Like the row's content, it is stable across task retries.
    row_hash = F.xxhash64(
        F.spark_partition_id(),
        *(name for name, dtype in dtypes.items() if "map<" not in dtype),
    )
    salted_rows = rows.withColumn(_SALT_COLUMN, F.pmod(row_hash, num_salts).cast("int"))
    replicated_table = table.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_table, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )
