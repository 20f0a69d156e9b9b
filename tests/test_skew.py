"""Tests for data skew: joins on hot keys stay correct and balanced, and physical plans remain scalable."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from idweave.algorithms.pieces import partition_by_component
from idweave.plans.audits import top_hubs
from idweave.plans.ingestion import edge_weights
from idweave.settings import session_settings, task_count, max_task_rows
from idweave.skew.buckets import (
    ROW_BYTES,
    partition_into_buckets,
    per_bucket,
    count_weighted_rows,
)
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize
from idweave.sources.sizes import fits_broadcast
from tests.support import bag, make_df, physical_plan

# Half of the rows are exact duplicates, and many others have a null join key.
FACT_ROWS = (
    [(1, "copy")] * 400
    + [(None, str(n)) for n in range(100)]
    + [(n, str(n)) for n in range(300)]
)
LOOKUP_ROWS = [(n, f"name {n}") for n in range(1, 300, 2)] + [
    (1, "second name"),
    (None, "nameless"),
]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(small_tasks, how):
    fact_df = make_df(small_tasks, FACT_ROWS, "key", "fact")
    dim_df = make_df(small_tasks, LOOKUP_ROWS, "key", "name")
    dim_df = dim_df.withColumn("key", F.col("key").cast("int"))
    assert bag(lookup(fact_df, dim_df, "key", how)) == bag(
        fact_df.join(dim_df, "key", how)
    )


def test_hot_key_is_distributed_across_partitions(small_tasks):
    fact_df = small_tasks.range(3000).select(
        F.when(F.col("id") < 2000, 1).otherwise(F.col("id")).alias("key"), "id"
    )
    with session_settings(small_tasks, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(
            fact_df, make_df(small_tasks, LOOKUP_ROWS, "key", "name"), "key"
        )
        partition_counts = bag(joined_df.select(F.spark_partition_id()))
    assert max(partition_counts.values()) < partition_counts.total() / 3


def test_broadcast_depends_on_input_file_size(spark):
    df = materialize(spark.range(5000).toDF("key"), "table")
    assert "BroadcastHashJoin" in physical_plan(lookup(df, df, "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert not fits_broadcast(df.filter("key = 1"))


def test_small_inputs_are_not_broadcast_after_fan_out_join_or_explode(spark):
    df = materialize(spark.range(5000).selectExpr("id % 2 AS key"), "table")
    exploded_df = df.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(5000))))
    assert not any(
        map(
            fits_broadcast,
            [exploded_df, df.join(df, "key"), df.join(df, "key", "left")],
        )
    )
    assert fits_broadcast(df.join(df, "key", "left_semi").groupBy("key").count())


def test_lookup_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_edge_weights_uses_pruning_pushdown_and_partial_aggregation_before_single_shuffle(
    spark, data_dir
):
    plan = physical_plan(edge_weights(spark, data_dir))
    assert (
        "ReadSchema: struct<left_type:string,left_value:string,right_type:string,right_value:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(left_type)" in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_top_hubs_applies_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 20, Partial" in physical_plan(top_hubs(spark, data_dir))


def test_bucket_sizes_are_bounded_without_extra_tasks_or_shuffles(small_tasks):
    bucketed_df = partition_into_buckets(small_tasks.range(8000), "id", 8000)
    sizes_df = per_bucket(
        bucketed_df, lambda bucket: pa.table({"size": [bucket.num_rows]}), "size bigint"
    )
    assert physical_plan(sizes_df).count("Exchange") == 1
    bucket_stats = bag(sizes_df.select("size", F.spark_partition_id()))
    assert bucket_stats.total() == 100 and max(size for size, _ in bucket_stats) < 120
    assert (
        len({partition_id for _, partition_id in bucket_stats})
        == task_count(small_tasks, 8000)
        < 100
    )


def test_weighted_row_count_scales_with_row_width(spark):
    df = make_df(
        spark,
        [(1, None), (2, ""), (3, "x" * ROW_BYTES), (4, "é" * ROW_BYTES)],
        "number",
        "text",
    )
    assert (
        count_weighted_rows(df)
        == count_weighted_rows(df.select(F.struct("*").alias("nested")))
        == 5
    )
    assert (
        count_weighted_rows(df.select("number")),
        count_weighted_rows(df.limit(0)),
    ) == (4, 0)


def test_bucket_bytes_are_bounded_with_long_identifiers(small_tasks):
    df = small_tasks.range(300).selectExpr(
        "lpad(id, 2000, 'x') AS src", "greatest(id, 9) AS component"
    )
    partitioned = partition_by_component(df)
    sizes = bag(
        per_bucket(
            partitioned.small,
            lambda bucket: pa.table({"size": [bucket.nbytes]}),
            "size bigint",
        )
    )
    assert max(sizes)[0] < 2.5 * max_task_rows(small_tasks) * ROW_BYTES
    assert bag(partitioned.oversized.select("component")) == {(9,): 10}
