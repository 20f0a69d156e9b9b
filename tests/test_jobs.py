"""Tests comparing each job that has a single correct result with its DuckDB reference query."""

import pytest

from idweave.plans import (
    activity,
    activity_sql,
    audits,
    audits_sql,
    campaigns,
    campaigns_sql,
    ingestion,
    ingestion_sql,
    maintenance,
    maintenance_sql,
    policies,
    policies_sql,
    resolution,
    resolution_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    structure,
    structure_sql,
    supplied_graph,
    supplied_graph_sql,
)
from idweave.plans.catalog import discover_jobs
from tests.support import assert_matches_sql, physical_plan

SQL_BY_JOB = {
    resolution.resolve_link_files: resolution_sql.LINK_FILE_PROFILES,
    resolution.resolve_link_files_contracted: resolution_sql.LINK_FILE_PROFILES,
    resolution.resolve_link_table: resolution_sql.LINK_TABLE_PROFILES,
    resolution.resolve_account_records: resolution_sql.ACCOUNT_RECORD_PROFILES,
    resolution.resolve_with_threshold: resolution_sql.MEMBERS_OVER_STRONG_PAIRS,
    resolution.resolve_weighted_links: resolution_sql.WEIGHTED_MEMBERS,
    resolution.identity_members: resolution_sql.MEMBERS_WITH_REPRESENTATIVES,
    resolution.export_profiles_csv: resolution_sql.LINK_TABLE_PROFILES,
    resolution.resolve_after_stop: resolution_sql.PLAIN_MEMBERS,
    resolution.sql_over_identity_views: resolution_sql.LINK_KINDS,
    ingestion.parse_link_lines: ingestion_sql.PARSED_LINKS,
    ingestion.quarantine_bad_links: ingestion_sql.REJECTED_LINKS,
    ingestion.edge_weights: ingestion_sql.EDGE_WEIGHTS,
    ingestion.strong_edges: ingestion_sql.STRONG_EDGES,
    ingestion.vertex_weights: ingestion_sql.VERTEX_WEIGHTS,
    ingestion.extend_type_dictionary: ingestion_sql.EXTENDED_DICTIONARY,
    supplied_graph.resolve_supplied_graph: supplied_graph_sql.GRAPH_PROFILES,
    supplied_graph.complete_vertices: supplied_graph_sql.COMPLETED_VERTICES,
    supplied_graph.edge_triplets: supplied_graph_sql.EDGE_TRIPLETS,
    supplied_graph.propagate_labels_once: supplied_graph_sql.LABELS_AFTER_ONE_HOP,
    supplied_graph.propagate_labels_capped: supplied_graph_sql.LABELS_WITHIN_HOP_LIMIT,
    supplied_graph.connected_components: supplied_graph_sql.COMPONENTS,
    supplied_graph.split_hub_stars: supplied_graph_sql.SPLIT_STARS,
    supplied_graph.neighbour_lists: supplied_graph_sql.ADJACENCY_LISTS,
    supplied_graph.encode_id_types: supplied_graph_sql.PACKED_TYPES,
    supplied_graph.vertex_id_digests: supplied_graph_sql.VERTEX_DIGESTS,
    supplied_graph.vertex_id_collisions: supplied_graph_sql.COLLIDING_IDS,
    policies.resolve_without_blocked: policies_sql.MEMBERS_WITHOUT_BLOCKED,
    policies.resolve_without_hubs: policies_sql.MEMBERS_WITHOUT_HUBS,
    policies.resolve_normalized: policies_sql.NORMALIZED_MEMBERS,
    policies.resolve_date_range: policies_sql.MEMBERS_OF_PERIOD,
    policies.resolve_per_group: policies_sql.MEMBERS_PER_GROUP,
    policies.resolve_by_type_priority: policies_sql.MEMBERS_BY_TYPE_RANK,
    policies.stable_identity_keys: policies_sql.STABLE_KEYS,
    policies.resolve_with_reviews: policies_sql.MEMBERS_AFTER_REVIEWS,
    policies.threshold_sweep: policies_sql.SIZES_PER_THRESHOLD,
    policies.evaluate_against_reviews: policies_sql.SCORES_PER_THRESHOLD,
    maintenance.merge_new_links: maintenance_sql.MERGED_MEMBERS,
    maintenance.merge_profile_changes: maintenance_sql.PROFILE_CHANGES,
    maintenance.identity_crosswalk: maintenance_sql.CROSSWALK,
    maintenance.retract_source: maintenance_sql.MOVED_BY_RETRACTION,
    maintenance.erase_identities: maintenance_sql.ERASED_IDENTIFIERS,
    maintenance.membership_history: maintenance_sql.MEMBERSHIP_PERIODS,
    maintenance.identity_churn: maintenance_sql.MONTHLY_CHURN,
    serving.lookup_identities: serving_sql.LOOKUP_RESULTS,
    serving.translate_identifiers: serving_sql.PHONES_OF_DEVICES,
    serving.golden_records: serving_sql.GOLDEN_RECORDS,
    serving.identity_tags: serving_sql.TAG_COUNTS,
    serving.identity_attributes: serving_sql.CURRENT_ATTRIBUTES,
    serving.sample_identities: serving_sql.SAMPLED_LINKS,
    activity.stamp_activity: activity_sql.ENRICHED_EVENTS,
    activity.stamp_activity_as_of: activity_sql.ENRICHED_EVENTS_AS_OF,
    activity.daily_reach: activity_sql.DAILY_REACH,
    activity.identity_sessions: activity_sql.SESSIONS,
    campaigns.export_audience: campaigns_sql.BUYER_ADDRESSES,
    campaigns.attribute_purchases: campaigns_sql.ATTRIBUTED_PURCHASES,
    audits.source_quality: audits_sql.SOURCE_QUALITY,
    audits.top_hubs: audits_sql.TOP_HUBS,
    audits.identity_size_histogram: audits_sql.SIZE_HISTOGRAM,
    audits.overmerged_identities: audits_sql.OVERMERGED_IDENTITIES,
    audits.type_coverage: audits_sql.MATCH_RATES,
    audits.source_overlap: audits_sql.SOURCE_OVERLAP,
    audits.source_impact: audits_sql.SOURCE_IMPACT,
    audits.reassigned_identifiers: audits_sql.OWNERSHIP_CHANGES,
    structure.explain_membership: structure_sql.PATHS_TO_REPRESENTATIVES,
    structure.pair_distances: structure_sql.REFUTED_PAIR_DISTANCES,
    structure.expand_requests: structure_sql.REQUEST_NEIGHBOURHOODS,
    structure.bridge_links: structure_sql.BRIDGES_BETWEEN_ACCOUNTS,
    structure.dense_rings: structure_sql.DENSE_RINGS,
    structure.split_by_nearest_account: structure_sql.NEAREST_ACCOUNTS,
    streams.stream_ingest_link_files: streams_sql.INGESTED_LINKS,
    streams.stream_edge_weights: streams_sql.TIMED_EDGE_WEIGHTS,
    streams.stream_identity_members: streams_sql.STORED_MEMBERS,
    streams.stream_hub_alerts: streams_sql.HUB_ALERTS,
    streams.stream_identity_activity: streams_sql.ACTIVITY_TOTALS,
}

# One job for each way the library iterates, runs a global aggregation, or reads back its own output.
EMPTY_INPUT_SENSITIVE_JOBS = [
    "resolve_link_files_contracted",
    "export_profiles_csv",
    "extend_type_dictionary",
    "threshold_sweep",
    "evaluate_against_reviews",
    "register_node_ids",
    "retract_source",
    "identity_churn",
    "export_audience",
    "approx_heavy_identifiers",
    "bridge_links",
    "stream_ingest_link_files",
    "stream_edge_weights",
    "learn_link_trust",
    "suggest_missing_links",
    "flag_junk_identifiers",
]


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    result = job(spark, data_dir)
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan(result)


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_JOBS)
def test_job_handles_empty_tables(spark, make_folder, name):
    job = discover_jobs()[name]
    empty_data_dir = make_folder()
    if job in SQL_BY_JOB:
        assert_matches_sql(job(spark, empty_data_dir), SQL_BY_JOB[job], empty_data_dir)
    else:
        assert job(spark, empty_data_dir).count() == 0
