"""The type dictionary (id_type, type_code, type_rank): compact vertex encoding and code assignment for new types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.edges import ends
from idweave.functions.identifiers import key_type
from idweave.functions.type_codes import MAX_CODE, pack_code, unpack_code
from idweave.operators.links import to_keyed_links
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize


def _filter_valid_type_codes(dictionary: DataFrame) -> DataFrame:
    return dictionary.filter(F.col("type_code").between(1, MAX_CODE)).select(
        "id_type", "type_code"
    )


def encode_types(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``id_type`` with ``packed``, which is 0 for a type that has no code."""
    with_codes = lookup(df, _filter_valid_type_codes(dictionary), "id_type")
    return with_codes.withColumn("packed", pack_code("type_code")).drop(
        "id_type", "type_code"
    )


def decode_types(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``id_type`` decoded from ``packed``, or null if the code is unknown."""
    types = (
        _filter_valid_type_codes(dictionary)
        .groupBy("type_code")
        .agg(F.min("id_type").alias("id_type"))
    )
    return lookup(
        df.withColumn("type_code", unpack_code("packed")), types, "type_code"
    ).drop("type_code")


def extend_dictionary(dictionary: DataFrame, links: DataFrame) -> DataFrame:
    """Add new types from the links to the dictionary, with ``is_new`` and each type's count of ``identifiers``.

    Existing types keep their code. New types are assigned unused codes in ascending order, or null once
    the codes run out. They have no rank, so they are treated as least trusted until one is set manually.
    """
    identifiers = ends(to_keyed_links(links)).select("node").distinct()
    counts = identifiers.groupBy(key_type("node").alias("id_type")).agg(
        F.count("*").alias("identifiers")
    )
    existing = dictionary.select(
        "id_type", "type_code", "type_rank", F.lit(False).alias("is_new")
    )
    types = materialize(
        existing.join(counts, "id_type", "full").fillna(
            {"is_new": True, "identifiers": 0}
        ),
        "types",
    )
    codes = dictionary.sparkSession.range(1, MAX_CODE + 1, numPartitions=1).toDF(
        "type_code"
    )
    unused_codes = _rank_smallest_values(
        codes.join(existing, "type_code", "left_anti").toDF("new_code"), "new_code"
    )
    assigned_codes = (
        _rank_smallest_values(types.filter("is_new"), "id_type")
        .join(unused_codes, "place")
        .drop("place")
    )
    return types.join(F.broadcast(assigned_codes), "id_type", "left").select(
        "id_type",
        F.coalesce("type_code", "new_code").alias("type_code"),
        "type_rank",
        "is_new",
        "identifiers",
    )


def _rank_smallest_values(df: DataFrame, column: str) -> DataFrame:
    """Rank the smallest values as ``place``, limited to ``MAX_CODE`` rows since no more can be assigned a code."""
    smallest = df.select(column).orderBy(column).limit(MAX_CODE)
    return smallest.withColumn("place", F.row_number().over(Window.orderBy(column)))
