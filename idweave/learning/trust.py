"""How likely a link is to join one person's identifiers, learned from reviews.

Each linked pair is described by categorical tokens: who claimed it and how, how often, and how
many rival partners its ends have. A logistic regression over the hashed tokens needs no
vocabulary, so a new source or type needs no change here.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.edges import symmetrize_edges, drop_self_loops
from idweave.functions.dates import utc_day, utc_midnight
from idweave.functions.identifiers import ACCOUNT, key_type
from idweave.learning.features import log_bucket, token
from idweave.operators.links import to_keyed_links, aggregate_pair_weights
from idweave.operators.reviews import get_reviewed_pairs
from idweave.settings import task_count
from idweave.skew.joins import lookup, lookup_endpoints
from idweave.sources.scratch import materialize

HASHED_FEATURES = 1 << 14
# Sources and methods are hashed into this many classes, which bounds the set that a hot pair collects.
_ORIGIN_CLASSES = 1024
_SCORE_DIGITS = 4


def pair_features(links: DataFrame) -> DataFrame:
    """(src, dst, tokens) for every linked pair of different identifiers."""
    pairs = aggregate_pair_weights(
        drop_self_loops(to_keyed_links(links)),
        _origin_tokens("source", F.col("source_name")).alias("sources"),
        _origin_tokens("method", F.get_json_object("extra_json", "$.method")).alias(
            "methods"
        ),
        utc_day(F.min("arrived_at")).alias("first_day"),
        utc_day(F.max("arrived_at")).alias("last_day"),
    )
    pairs = materialize(pairs, "pairs")
    nodes = (
        symmetrize_edges(pairs)
        .groupBy(F.col("src").alias("node"))
        .agg(
            log_bucket(F.count("*")).alias("partners"),
            log_bucket(F.count_if(key_type("dst") == ACCOUNT)).alias("accounts"),
            F.min("first_day").alias("since"),
        )
    )
    ends = _endpoint_features("src"), _endpoint_features("dst")
    described = lookup_endpoints(pairs, materialize(nodes, "nodes"))
    described = described.withColumns({"a": F.least(*ends), "b": F.greatest(*ends)})
    return materialize(
        described.select("src", "dst", _tokens().alias("tokens")), "features"
    )


def _endpoint_features(end: str) -> Column:
    """What is known of one end, as a struct by which the two ends are put in an order that ignores direction."""
    traits = (
        F.col(f"{end}_{name}").alias(name) for name in ("partners", "accounts", "since")
    )
    return F.struct(key_type(end).alias("type"), *traits)


def _tokens() -> Column:
    """The tokens of a pair whose ends' traits are in the columns ``a`` and ``b``."""
    counted = F.array(
        token("types", "a.type", "b.type"),
        token("rows", log_bucket("link_rows"), F.size("sources")),
        token("days", log_bucket(F.datediff("last_day", "first_day"))),
        token("fewer partners", F.least("a.partners", "b.partners")),
        token("more partners", F.greatest("a.partners", "b.partners")),
        token("accounts", "a.type", "b.type", "a.accounts", "b.accounts"),
        token(
            "known before",
            log_bucket(F.datediff("first_day", F.greatest("a.since", "b.since"))),
        ),
        token("appeared apart", log_bucket(F.abs(F.datediff("a.since", "b.since")))),
        *(
            token(f"{end} partners", "a.type", "b.type", f"{end}.partners")
            for end in "ab"
        ),
    )
    return F.concat(counted, "sources", "methods")


def _origin_tokens(name: str, origin: Column) -> Column:
    classes = F.sort_array(
        F.collect_set(F.pmod(F.xxhash64(origin), F.lit(_ORIGIN_CLASSES)))
    )
    return F.transform(classes, lambda number: token(name, number))


def split_reviews(reviews: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Decided reviews (src, dst, same_person) before a UTC day, and later ones of pairs not reviewed before it."""
    pairs = get_reviewed_pairs(reviews)
    is_early = F.col("reviewed_at") < utc_midnight(cutoff)
    earlier = pairs.filter(is_early)
    later = lookup(
        pairs.filter(~is_early),
        earlier.select("src", "dst").distinct(),
        ["src", "dst"],
        "left_anti",
    )
    return tuple(
        part.select("src", "dst", "same_person").dropna() for part in (earlier, later)
    )


def train(features: DataFrame, verdicts: DataFrame) -> PipelineModel:
    """Fit the model to the verdicts on linked pairs.

    One featureless example of each verdict acts as a prior, so that there is a model, and a
    cautious one, even when the reviews are few or all alike.
    """
    votes = verdicts.groupBy(
        "src", "dst", F.col("same_person").cast("double").alias("label")
    ).count()
    prior = features.sparkSession.range(2, numPartitions=1).select(
        F.array(), F.col("id").cast("double"), F.lit(1)
    )
    examples = (
        features.join(votes, ["src", "dst"])
        .select("tokens", "label", "count")
        .union(prior)
    )
    examples = materialize(
        examples.groupBy("tokens", "label").agg(F.sum("count").alias("count")),
        "examples",
    )
    # Every iteration is a job over these partitions; a fixed layout also keeps the fit repeatable.
    tasks = task_count(features.sparkSession, examples.count())
    examples = examples.repartition(tasks, "tokens").sortWithinPartitions(
        "tokens", "label"
    )
    hashing = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.002, standardization=False, maxIter=30, tol=1e-4
    )
    return Pipeline(stages=[hashing, regression]).fit(examples)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """(src, dst, trust), with trust from 0 to 1."""
    return model.transform(features).select(
        "src", "dst", vector_to_array(F.col("probability"))[1].alias("trust")
    )


def evaluate_ranking(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row (confirmed, refuted, area_under_roc) over the verdicts on scored pairs.

    The area is taken over scores of four decimals, so at most 10,001 rows are put in order.
    """
    same = F.col("same_person")
    levels = (
        lookup(verdicts, scores, ["src", "dst"], "inner")
        .groupBy(F.round("trust", _SCORE_DIGITS).alias("level"))
        .agg(F.count_if(same).alias("confirmed"), F.count_if(~same).alias("refuted"))
        .withColumn(
            "beaten",
            F.sum("refuted").over(Window.orderBy("level")) - F.col("refuted") / 2,
        )
    )
    area = F.try_divide(
        F.sum(F.col("confirmed") * F.col("beaten")),
        F.sum("confirmed") * 1.0 * F.sum("refuted"),
    )
    return levels.agg(
        F.coalesce(F.sum("confirmed"), F.lit(0)).alias("confirmed"),
        F.coalesce(F.sum("refuted"), F.lit(0)).alias("refuted"),
        area.alias("area_under_roc"),
    )


def evaluate_clustering(labelled: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One row: the shares of confirmed pairs that (node, component) joins and of refuted ones that it does not."""
    same = F.col("same_person")
    joined = (F.col("src_component") == F.col("dst_component")).eqNullSafe(True)
    return (
        lookup_endpoints(verdicts, labelled.select("node", "component"))
        .agg(
            F.count_if(same).alias("confirmed"),
            F.count_if(~same).alias("refuted"),
            F.try_divide(F.count_if(same & joined), F.count_if(same)).alias(
                "confirmed_joined"
            ),
            F.try_divide(F.count_if(~same & ~joined), F.count_if(~same)).alias(
                "refuted_apart"
            ),
        )
        .withColumn(
            "balanced_accuracy",
            (F.col("confirmed_joined") + F.col("refuted_apart")) / 2,
        )
    )
