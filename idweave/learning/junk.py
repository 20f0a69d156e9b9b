"""Detect identifiers that behave like placeholders, public terminals or bots.

Each behavioural count is converted to a *surprisal*, which measures how rare a count that high is
within the identifier's type. A logistic regression trained on the block list then weights the surprisals.
The list is short and incomplete, so unlisted identifiers are only weak negative examples, and the
coefficients are constrained to be non-negative.

Identifiers with the same type and bucketed counts form one *cell*. Training and ranking operate on
cells, whose number per type is bounded regardless of the number of identifiers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.edges import symmetrize_edges
from idweave.functions.dates import utc_day
from idweave.functions.identifiers import (
    ACCOUNT,
    identifier_key,
    key_parts,
    key_type,
    key_value,
)
from idweave.learning.features import log_bucket
from idweave.operators.activity import filter_valid_events
from idweave.operators.links import to_keyed_links, aggregate_pair_weights
from idweave.operators.policies import get_blocked_nodes
from idweave.skew.joins import lookup
from idweave.sources.scratch import materialize

# partner_days counts the days on which a new partner was first seen. repeated_characters counts characters
# equal to the previous one, which detects placeholders such as 0000000 while they are still rare.
BEHAVIOUR = (
    "partners",
    "accounts",
    "partner_days",
    "mentions",
    "events",
    "event_days",
    "repeated_characters",
)
_LEVELS = [f"{name}_level" for name in BEHAVIOUR]
_CELL = ["id_type", *_LEVELS]
# Prior surprisals for junk, independent of the block list: it is as widely shared as the top 1 in 20,000 identifiers.
_JUNK_PRIOR = {"partners": 10.0, "accounts": 10.0, "partner_days": 10.0}
_SCORE_DIGITS = 5
# An identifier counts as shared, and gets non-zero surprisals, only if it has more partners than is plausible for
# one person and its partner or account count is several buckets (about threefold) above the mean for its type.
_PERSONAL_PARTNERS = 4
_LEVELS_ABOVE_MEAN = 3
# Minimum number and fraction of refuted links for reviews to label an identifier as junk.
_EXPOSING_VERDICTS, _EXPOSING_SHARE = 4, 0.8


def behaviour_features(links: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the ``BEHAVIOUR`` counts for every ``node`` that appears in a link or an event."""
    is_partner = F.col("src") != F.col("dst")
    link_features = (
        symmetrize_edges(
            aggregate_pair_weights(
                to_keyed_links(links), utc_day(F.min("arrived_at")).alias("day")
            )
        )
        .groupBy(F.col("src").alias("node"))
        .agg(
            F.count_if(is_partner).alias("partners"),
            F.count_if(is_partner & (key_type("dst") == ACCOUNT)).alias("accounts"),
            F.count_distinct(F.when(is_partner, F.col("day"))).alias("partner_days"),
            F.sum("link_rows").alias("mentions"),
        )
    )
    event_features = (
        filter_valid_events(events)
        .groupBy("node", utc_day("occurred_at").alias("day"))
        .agg(F.count_distinct("activity_id").alias("events"))
        .groupBy("node")
        .agg(F.sum("events").alias("events"), F.count("day").alias("event_days"))
    )
    repeat_count = F.regexp_count(key_value("node"), F.lit(r"(.)(?=\1)"))
    return (
        link_features.join(event_features, "node", "full")
        .fillna(0)
        .withColumn("repeated_characters", repeat_count)
    )


def rank_junk(links: DataFrame, events: DataFrame, block_list: DataFrame) -> DataFrame:
    """Return every identifier with its junk_score (0 to 1), junk_rank (1-based), is_blocked and behavioural counts."""
    blocked = get_blocked_nodes(block_list).withColumn("is_blocked", F.lit(True))
    nodes = (
        behaviour_features(links, events)
        .join(blocked, "node", "left")
        .fillna({"is_blocked": False})
    )
    nodes = materialize(nodes, "behaviour").select("*", *key_parts("node"))
    nodes = nodes.withColumns(
        {level: log_bucket(name) for level, name in zip(_LEVELS, BEHAVIOUR)}
    )
    cells = nodes.groupBy(_CELL).agg(
        F.count("*").alias("size"), F.count_if("is_blocked").alias("blocked")
    )
    ranked = _with_ranks(_score_cells(materialize(_with_surprisals(cells), "cells")))
    return lookup(nodes, ranked, _CELL, "inner").select(
        "id_type", "id_value", "junk_score", "junk_rank", "is_blocked", *BEHAVIOUR
    )


def evaluate_junk_flags(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate ``is_flagged`` against link review labels (src, dst, same_person).

    Returns one row (flagged, exposed, precision, recall). Precision is the fraction of reviewed links that were
    refuted, averaged over flagged identifiers. Recall is the fraction of identifiers labelled as junk by the
    reviews (``exposed``) that are flagged.
    """
    refuted = (~F.col("same_person")).cast("int")
    stats = (
        symmetrize_edges(labels)
        .groupBy("src")
        .agg(F.sum(refuted).alias("refuted"), F.avg(refuted).alias("share"))
    )
    is_flagged = F.col("is_flagged")
    is_junk = (F.col("refuted") >= _EXPOSING_VERDICTS) & (
        F.col("share") >= _EXPOSING_SHARE
    )
    return predictions.join(
        stats, identifier_key("id_type", "id_value") == F.col("src"), "left"
    ).agg(
        F.count_if(is_flagged).alias("flagged"),
        F.count_if(is_junk).alias("exposed"),
        F.avg(F.when(is_flagged, F.col("share"))).alias("precision"),
        F.try_divide(F.count_if(is_flagged & is_junk), F.count_if(is_junk)).alias(
            "recall"
        ),
    )


def _with_surprisals(cells: DataFrame) -> DataFrame:
    """Add ``surprises``: for each count, the negative log of the fraction of the type at or above its bucket."""
    by_type = Window.partitionBy("id_type")
    tail_counts = (
        F.sum("size").over(by_type.orderBy(F.desc(level))) for level in _LEVELS
    )
    levels = F.col("partners_level"), F.col("accounts_level")
    deviations = (
        level - F.sum(level * F.col("size")).over(by_type) / F.sum("size").over(by_type)
        for level in levels
    )
    is_personal = F.col("partners_level") <= log_bucket(F.lit(_PERSONAL_PARTNERS))
    is_shared = (~is_personal & (F.greatest(*deviations) >= _LEVELS_ABOVE_MEAN)).cast(
        "int"
    )
    surprisals = (
        is_shared * F.log(F.sum("size").over(by_type) / count) for count in tail_counts
    )
    return cells.withColumn("surprises", F.array(*surprisals))


def _training_examples(cells: DataFrame) -> DataFrame:
    """Build weighted training examples (surprises, label, share).

    The weights of each class sum to one, and the prior counts as one blocked identifier.
    """
    num_blocked, total = (
        value or 0 for value in cells.agg(F.sum("blocked"), F.sum("size")).first()
    )
    prior_features = F.lit([_JUNK_PRIOR.get(name, 0.0) for name in BEHAVIOUR])
    prior = cells.sparkSession.range(1, numPartitions=1).select(
        prior_features, F.lit(1)
    )
    junk = cells.filter("blocked > 0").select("surprises", "blocked").union(prior)
    junk = junk.select(
        "surprises",
        F.lit(1.0).alias("label"),
        (F.col("blocked") / (num_blocked + 1)).alias("share"),
    )
    return junk.union(
        cells.select(
            "surprises", F.lit(0.0), (F.col("size") - F.col("blocked")) / max(total, 1)
        )
    )


def _score_cells(cells: DataFrame) -> DataFrame:
    """Fit the model and compute the junk_score of each cell."""
    lower_bounds = Matrices.dense(1, len(BEHAVIOUR), [0.0] * len(BEHAVIOUR))
    regression = LogisticRegression(
        weightCol="share",
        regParam=0.02,
        maxIter=30,
        tol=1e-4,
        lowerBoundsOnCoefficients=lower_bounds,
    )
    features = array_to_vector(F.col("surprises"))
    model = regression.fit(_training_examples(cells).withColumn("features", features))
    scored = model.transform(cells.withColumn("features", features))
    junk_score = F.round(vector_to_array(F.col("probability"))[1], _SCORE_DIGITS)
    return materialize(
        scored.select(*_CELL, "size", junk_score.alias("junk_score")), "scored-cells"
    )


def _with_ranks(scored: DataFrame) -> DataFrame:
    """Add junk_rank: one plus the number of identifiers with a higher score.

    The unpartitioned window sorts at most 100,001 distinct scores.
    """
    score_counts = scored.groupBy("junk_score").agg(F.sum("size").alias("size"))
    rank = F.sum("size").over(Window.orderBy(F.desc("junk_score"))) - F.col("size") + 1
    return scored.drop("size").join(
        score_counts.select("junk_score", rank.alias("junk_rank")), "junk_score"
    )
