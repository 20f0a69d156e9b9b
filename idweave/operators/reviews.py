"""Manual reviews: verdicts (``same_person``) on pairs of identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idweave.algorithms.edges import orient_edges, drop_self_loops
from idweave.operators.links import to_keyed_links


def get_reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Return the reviews of two distinct, valid identifiers, oriented so that ``src < dst``."""
    return orient_edges(drop_self_loops(to_keyed_links(reviews)))


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null verdict for each pair as (src, dst, same_person)."""
    verdicts = get_reviewed_pairs(reviews).filter(F.col("same_person").isNotNull())
    latest_verdict = F.max_by("same_person", F.struct("reviewed_at", "review_id"))
    return verdicts.groupBy("src", "dst").agg(latest_verdict.alias("same_person"))
