"""Identity history over a series of snapshots, each including the rows that arrived before its UTC day.

History is stored as *transitions*: rows (node, day, identity_id, earlier_id) recording when an identifier
first appears or changes identity. Each link is processed once, in the period in which it arrives, so the
cost scales with the number of links and changes rather than the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from idweave.algorithms.edges import ends, orient_edges
from idweave.algorithms.pieces import partition_graph
from idweave.algorithms.timeline import components_over_time, from_day
from idweave.functions.dates import utc_day, utc_midnight
from idweave.functions.identifiers import key_digest, key_parts
from idweave.kernels.replay import TRANSITION_SCHEMA, replay_pieces
from idweave.operators.identities import derive_identity_id, representative_sort_key
from idweave.operators.links import DEFAULT_WEIGHT, to_keyed_links
from idweave.skew.buckets import per_bucket
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize, scratch_scope

_GROUP_KEY = ["level", "component"]


def compute_identity_transitions(
    links: DataFrame, snapshot_days: Sequence[date] | None = None
) -> DataFrame:
    """Compute identity transitions across ``snapshot_days``, defaulting to daily snapshots.

    Components that stay small have their full history replayed within a task, after one shuffle.
    Oversized components are contracted using joins, for all snapshots at once.
    """
    dated_links = (
        orient_edges(to_keyed_links(links))
        .withColumn("day", _first_snapshot_day(snapshot_days))
        .filter("day IS NOT NULL")
    )
    pairs = dated_links.groupBy("src", "dst", "day").agg(
        (F.count("*") * DEFAULT_WEIGHT).alias("weight")
    )
    with scratch_scope(links.sparkSession) as materialize_result:
        subgraphs = partition_graph(materialize(pairs, "dated-pairs"))
        transitions = per_bucket(
            subgraphs.small, replay_pieces, TRANSITION_SCHEMA
        ).select(
            "node",
            "day",
            key_digest("leader").alias("identity_id"),
            key_digest("earlier").alias("earlier_id"),
        )
        if subgraphs.oversized is not None:
            transitions = transitions.unionByName(
                _compute_transitions_with_joins(subgraphs.oversized)
            )
        return materialize_result(transitions, "turns")


def _first_snapshot_day(snapshot_days: Sequence[date] | None) -> Column:
    """Return the day of the first snapshot that includes the row, or null if there is none."""
    if snapshot_days is None:
        return F.date_add(utc_day("arrived_at"), 1)
    candidate_days = (
        F.when(F.col("arrived_at") < utc_midnight(day), F.lit(day))
        for day in sorted(snapshot_days)
    )
    return F.coalesce(*candidate_days, F.lit(None).cast("date"))


def _compute_transitions_with_joins(pairs: DataFrame) -> DataFrame:
    """Compute transitions from dated pairs by joining membership intervals to each group's identity ID history."""
    intervals = F.transform(
        "stays",
        lambda entry, index: entry.withField("until", F.get("stays", index + 1)["day"]),
    )
    memberships = materialize(
        components_over_time(pairs).select("node", F.inline(intervals)), "stays"
    )
    id_history = materialize(
        _compute_group_id_history(_find_representative_candidates(pairs, memberships)),
        "group-names",
    )
    assignments = (
        lookup(memberships, id_history, _GROUP_KEY, "inner")
        .select("node", "until", F.inline(from_day(F.col("names"), F.col("day"))))
        .filter(_is_active_on(F.col("day"), F.col("until")))
    )
    with_previous_id = assignments.drop("until").withColumn(
        "earlier_id", F.lag("identity_id").over(_node_history_window())
    )
    return with_previous_id.filter("identity_id IS DISTINCT FROM earlier_id")


def _find_representative_candidates(
    pairs: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return (level, component, day, until, standing): the minimum member sort key per group and interval.

    Each interval is a period in which a member's group and weight are constant. The number of rows per
    group is bounded by the number of possible date intervals, regardless of its member count.
    """
    daily_weights = (
        ends(pairs).groupBy("node", "day").agg(F.sum("weight").alias("weight"))
    )
    cumulative_weights = daily_weights.select(
        "node",
        F.col("day").alias("weighed"),
        F.lead("day").over(_node_history_window()).alias("reweighed"),
        F.sum("weight").over(_node_history_window()).alias("weight"),
    )
    return (
        cumulative_weights.join(memberships, "node")
        .withColumns(
            {
                "day": F.greatest("day", "weighed"),
                "until": F.least("until", "reweighed"),
            }
        )
        .filter(_is_active_on(F.col("day"), F.col("until")))
        .select("*", *key_parts("node"))
        .groupBy(*_GROUP_KEY, "day", "until")
        .agg(F.min(representative_sort_key()).alias("standing"))
    )


def _compute_group_id_history(candidates: DataFrame) -> DataFrame:
    """Return (level, component, names), where ``names`` lists (day, identity_id) for each change of representative."""
    # Prune candidates outranked by one that starts on the same day and ends later; they can never be selected.
    longest_first = Window.partitionBy(*_GROUP_KEY, "day").orderBy(
        F.desc_nulls_first("until")
    )
    grouped = (
        candidates.repartition(*_GROUP_KEY)
        .withColumn("best", F.min("standing").over(longest_first))
        .filter("standing = best")
        .groupBy(_GROUP_KEY)
        .agg(F.collect_list(F.struct("standing", "day", "until")).alias("bids"))
    )

    def select_representative(day: Column) -> Column:
        active = F.filter(
            "bids",
            lambda candidate: (candidate["day"] <= day)
            & _is_active_on(day, candidate["until"]),
        )
        return F.struct(
            day.alias("day"), F.array_min(active["standing"]).alias("standing")
        )

    def has_changed(representative: Column, index: Column) -> Column:
        return ~representative["standing"].eqNullSafe(
            F.get("winners", index - 1)["standing"]
        )

    def to_id_entry(representative: Column) -> Column:
        return F.struct(
            representative["day"].alias("day"),
            derive_identity_id(representative["standing"]),
        )

    representatives = grouped.withColumn(
        "winners",
        F.transform(F.sort_array(F.array_distinct("bids.day")), select_representative),
    )
    return representatives.select(
        *_GROUP_KEY,
        F.transform(F.filter("winners", has_changed), to_id_entry).alias("names"),
    )


def _is_active_on(day: Column, until: Column) -> Column:
    """Check whether ``day`` is before an interval's exclusive end. A null ``until`` means it is open-ended."""
    return until.isNull() | (day < until)


def build_membership_periods(transitions: DataFrame) -> DataFrame:
    """Return (node, valid_from, valid_to, identity_id), with one row per continuous membership period."""
    valid_to = F.lead("day").over(_node_history_window())
    return transitions.select(
        "node",
        F.col("day").alias("valid_from"),
        valid_to.alias("valid_to"),
        "identity_id",
    )


def compute_churn(transitions: DataFrame, snapshot_days: Sequence[date]) -> DataFrame:
    """Count the total, created, merged, renamed and retained (``kept``) identities per snapshot_day.

    ``parts`` counts an identity's predecessors: the distinct previous IDs in its transitions, plus the
    identity itself if its representative has no transition that day.
    """
    has_new_id = F.bool_or(key_digest("node") == F.col("identity_id"))
    changed = transitions.groupBy("day", "identity_id").agg(
        (F.count_distinct("earlier_id") + (~has_new_id).cast("int")).alias("parts"),
        F.count("earlier_id").alias("moved"),
    )
    date_spine = transitions.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(snapshot_days))).alias("day")
    )
    predecessor_count = F.col("parts")
    daily_counts = (
        changed.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(F.col("day").alias("snapshot_day"))
        .agg(
            F.sum(1 - predecessor_count).alias("growth"),
            F.count_if(predecessor_count == 0).alias("created"),
            F.count_if(predecessor_count > 1).alias("merged"),
            F.count_if((predecessor_count == 1) & (F.col("moved") > 0)).alias(
                "renamed"
            ),
            F.zeroifnull(F.sum("moved")).alias("moved_identifiers"),
        )
    )
    identity_count = F.sum("growth").over(Window.orderBy("snapshot_day"))
    totals = daily_counts.withColumn("identities", identity_count).filter(
        "identities > 0"
    )
    retained = F.expr("identities - created - merged - renamed AS kept")
    return totals.select(
        "snapshot_day",
        "identities",
        "created",
        "merged",
        "renamed",
        retained,
        "moved_identifiers",
    )


def _node_history_window() -> WindowSpec:
    """Return a per-node window ordered by day. Partitions are small, with at most one row per snapshot."""
    return Window.partitionBy("node").orderBy("day")
