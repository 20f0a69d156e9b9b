"""ML jobs trained on ``link_reviews``, ``merge_reviews`` or ``blocked_ids``."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.identifiers import key_parts, pair_parts
from idweave.learning import suggestions, trust
from idweave.learning.junk import evaluate_junk_flags, rank_junk
from idweave.operators.identities import (
    MEMBER_FIELDS,
    label_identifiers,
    assign_identity_ids,
    resolve_links,
)
from idweave.operators.links import to_keyed_links, aggregate_node_weights
from idweave.operators.reviews import get_latest_verdicts
from idweave.plans.default_dates import TRAINING_CUTOFF
from idweave.sources.folders import join_path, publish, write_table
from idweave.sources.scratch import materialize, scratch_path
from idweave.sources.tables import read_table

log = logging.getLogger(__name__)


def _train_and_score_trust(
    spark: SparkSession, data_dir: str, output: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Train and save the trust model; return the saved model's scores and the holdout verdicts."""
    features = trust.pair_features(read_table(spark, data_dir, "id_links"))
    train_verdicts, holdout_verdicts = trust.split_reviews(
        read_table(spark, data_dir, "link_reviews"), cutoff
    )
    publish(
        spark, join_path(output, "model"), trust.train(features, train_verdicts).save
    )
    return (
        trust.score(PipelineModel.load(join_path(output, "model")), features),
        holdout_verdicts,
    )


def _write_quality_report(metrics: DataFrame, output: str) -> None:
    log.info(
        "quality on the held-out reviews: %s",
        write_table(metrics, join_path(output, "quality")).first().asDict(),
    )


def learn_link_trust(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the match probability of each linked pair. Writes ``model`` and its holdout metrics, ``quality``.

    The model is trained on verdicts before ``cutoff`` and evaluated on pairs first reviewed later.
    Returns every pair of distinct identifiers in ``id_links`` with a trust score from 0 to 1.
    """
    output = output or scratch_path(spark, "trust")
    scores, holdout_verdicts = _train_and_score_trust(spark, data_dir, output, cutoff)
    scores = materialize(scores, "scores")
    _write_quality_report(trust.evaluate_ranking(scores, holdout_verdicts), output)
    return scores.select(*pair_parts(), "trust")


def resolve_with_learned_trust(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    min_trust: float = 0.5,
) -> DataFrame:
    """Resolve members using only links the model accepts. Writes ``model``, ``accepted_links`` and ``quality``.

    A pair becomes an edge if :func:`learn_link_trust` scores it at least ``min_trust``. Rejected links
    still contribute to node weights, and identifiers without an accepted link become singletons.
    """
    output = output or scratch_path(spark, "trust")
    scores, holdout_verdicts = _train_and_score_trust(spark, data_dir, output, cutoff)
    scored_links = scores.select(
        *key_parts("src", "left"), *key_parts("dst", "right"), "trust"
    )
    accepted_links = write_table(
        scored_links.filter(F.col("trust") >= min_trust),
        join_path(output, "accepted_links"),
    )
    nodes = aggregate_node_weights(
        to_keyed_links(read_table(spark, data_dir, "id_links"))
    )
    labelled = label_identifiers(nodes, to_keyed_links(accepted_links))
    _write_quality_report(trust.evaluate_clustering(labelled, holdout_verdicts), output)
    return assign_identity_ids(labelled).select(*MEMBER_FIELDS)


def suggest_missing_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    min_score: float = 0.5,
) -> DataFrame:
    """Suggest identity merges based on near-duplicate identifiers and account details.

    The scorer is trained on all reviews before ``cutoff``; its precision and recall on later
    ``merge_reviews`` are written to ``quality``. Returns the pairs not rejected by a review: identity_a,
    identity_b, score (``min_score`` to 1), shared_clues (a count), evidence (their types), and
    is_confirmed (already matched by reviews). See :mod:`idweave.learning.suggestions` for the method.
    """
    members = resolve_links(read_table(spark, data_dir, "id_links"))
    members = materialize(members.select("node", "weight", *MEMBER_FIELDS), "members")
    merge_reviews = read_table(spark, data_dir, "merge_reviews")
    reviews = merge_reviews.unionByName(read_table(spark, data_dir, "link_reviews"))
    (train_verdicts, _), (_, holdout_verdicts) = trust.split_reviews(
        reviews, cutoff
    ), trust.split_reviews(merge_reviews, cutoff)
    merges = suggestions.score_merges(
        members,
        read_table(spark, data_dir, "account_records"),
        train_verdicts,
        min_score,
    )
    merges = materialize(merges, "merges")
    train_pairs, holdout_pairs, reviewed_pairs = (
        suggestions.identity_verdicts(members, verdicts)
        for verdicts in (train_verdicts, holdout_verdicts, get_latest_verdicts(reviews))
    )
    metrics = suggestions.evaluate_merges(
        merges, holdout_pairs.join(train_pairs, ["src", "dst"], "left_anti")
    )
    _write_quality_report(metrics, output or scratch_path(spark, "suggestions"))
    return suggestions.drop_refuted_merges(merges, reviewed_pairs)


def flag_junk_identifiers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Rank all identifiers by behavioral similarity to blocked ones and flag scores of at least ``min_score``.

    Returns id_type, id_value, junk_score, junk_rank, is_blocked, the count features from ``id_links`` and
    ``id_activity``, and is_flagged. Writes ``quality``, which evaluates the flags against ``link_reviews``
    (never used in training). See :mod:`idweave.learning.junk` for the method.
    """
    links = read_table(spark, data_dir, "id_links")
    events = read_table(spark, data_dir, "id_activity")
    ranked = rank_junk(links, events, read_table(spark, data_dir, "blocked_ids"))
    flagged = materialize(
        ranked.withColumn("is_flagged", F.col("junk_score") >= min_score), "ranked"
    )
    verdicts = get_latest_verdicts(read_table(spark, data_dir, "link_reviews"))
    _write_quality_report(
        evaluate_junk_flags(flagged, verdicts), output or scratch_path(spark, "junk")
    )
    return flagged
