"""Suggest merges of separate identities that are probably the same person.

An identity has a *match key* (the ``clue`` column) if one of its members, or a value in one of its
account records, normalizes to that key. Keys one edit apart also match. Identities that share a key are
compared only with the key's primary identity, so the number of candidate pairs grows linearly rather
than quadratically. Match reliability is estimated from reviews by match type, key frequency, and whether
both sides have their own account and name, as members of a household do.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idweave.algorithms.edges import ends, orient_edges, drop_self_loops
from idweave.functions.identifiers import (
    ACCOUNT,
    EMAIL,
    LOGIN,
    NAME,
    PHONE,
    identifier_key,
    key_type,
    key_value,
)
from idweave.functions.spellings import (
    extract_digits,
    fold_case_and_accents,
    normalize_text,
)
from idweave.operators.links import accepted_links
from idweave.operators.records import ACCOUNT_RECORDS, records_to_links
from idweave.skew.joins import lookup, lookup_endpoints
from idweave.skew.sieve import BloomFilter
from idweave.sources.scratch import materialize

# Prior reliability: matches on a name or on values that differ by a digit are weak, and others are usually correct.
_WEAK_RELIABILITY = 0.3
_OTHER_RELIABILITY = 0.8
# Frequency bands: maximum identities per key -> multiplier on the prior. More frequent keys count as placeholders.
_BANDS = {2: 1.0, 4: 0.8, 8: 0.3}
_PLACEHOLDER_SHARE = 0.02
# Manually entered identifier types, and the length range in which a single edit suggests a typo rather than chance.
_TYPED_KINDS = (EMAIL, LOGIN, PHONE)
_TYPED_LENGTHS = (8, 254)
_CASE = ["evidence", "band", "two_accounts", "two_names"]
_PRIOR_PSEUDO_COUNT = 10
# An identity with more accounts than this is itself likely to be several people.
_ACCOUNTS_PER_PERSON = 2

_RECORDS_WITH_NAMES = replace(
    ACCOUNT_RECORDS, lists={**ACCOUNT_RECORDS.lists, NAME: "names"}
)


def with_match_key(df: DataFrame, type_col: str, value_col: str) -> DataFrame:
    """Add ``clue``: a match key that ignores case, accents, whitespace, phone punctuation and leading zeros.

    An email address is treated as an email even if it was given as a login, and word order in names
    is ignored. The key is null if the normalized value is empty.
    """
    kind = F.col("clue_kind")
    text = F.col("clue_text")
    sorted_words = F.array_join(F.sort_array(F.split(text, r"[\s,;]+")), "")
    compact = F.regexp_replace(
        F.when(kind == PHONE, extract_digits(text)).otherwise(text),
        r"\s+|\A0+(?=[0-9]*\z)",
        "",
    )
    normalized = F.when(kind == NAME, sorted_words).otherwise(compact)
    return (
        df.withColumn(
            "clue_kind",
            F.when(F.col(value_col).contains("@"), EMAIL).otherwise(
                normalize_text(type_col)
            ),
        )
        .withColumn("clue_text", fold_case_and_accents(F.trim(value_col)))
        .withColumn("clue", identifier_key(kind, F.nullif(normalized, F.lit(""))))
        .drop("clue_kind", "clue_text")
    )


def score_merges(
    members: DataFrame, records: DataFrame, labels: DataFrame, min_score: float
) -> DataFrame:
    """Return (src, dst, score, shared_clues, evidence) for likely identity merges, with ``src < dst``.

    ``members`` must be materialized. The identifier-level ``labels`` (src, dst, same_person) are used only
    to estimate the reliability of each case. ``evidence`` lists the match types.
    """
    match_keys = _identity_match_keys(members, records)
    type_counts = (
        F.count_if(key_type("clue") == kind).alias(f"{kind}s")
        for kind in (ACCOUNT, NAME)
    )
    identities = materialize(
        match_keys.groupBy(F.col("identity_id").alias("node")).agg(*type_counts),
        "identities",
    )
    matches = materialize(
        _exact_match_pairs(match_keys).unionByName(_typo_match_pairs(match_keys)),
        "shared-clues",
    )
    bands = (
        F.when(F.col("holders") <= max_identities, multiplier)
        for max_identities, multiplier in _BANDS.items()
    )
    max_accounts = F.greatest(
        "src_accounts", "dst_accounts", F.lit(_ACCOUNTS_PER_PERSON)
    )
    matches = lookup_endpoints(matches, identities, "inner").select(
        "src",
        "dst",
        "evidence",
        F.coalesce(*bands, F.lit(_PLACEHOLDER_SHARE)).alias("band"),
        (F.least("src_accounts", "dst_accounts") > 0).alias("two_accounts"),
        (F.least("src_names", "dst_names") > 0).alias("two_names"),
        (max_accounts / _ACCOUNTS_PER_PERSON).alias("people"),
    )
    matches = materialize(matches, "cases")
    identity_labels = materialize(
        identity_verdicts(members, labels), "reviewed-identities"
    )
    is_weak = F.col("evidence").startswith(f"{NAME}:") | F.col("evidence").endswith(
        ": digit"
    )
    priors = matches.withColumn(
        "prior",
        F.when(is_weak, _WEAK_RELIABILITY).otherwise(_OTHER_RELIABILITY)
        * F.col("band"),
    )
    # Use only pairs with a single match to estimate the reliability of that match in isolation.
    single_match_pairs = matches.groupBy("src", "dst").count().filter("count = 1")
    candidates = (
        _with_reliability(
            priors,
            _CASE,
            identity_labels.join(single_match_pairs, ["src", "dst"], "left_semi"),
        )
        .groupBy("src", "dst", "people")
        .agg(
            (-F.expm1(F.sum(F.log1p(-F.col("reliability"))))).alias("prior"),
            F.count("*").alias("shared_clues"),
            F.sort_array(F.collect_set(F.struct(*_CASE))).alias("cases"),
        )
    )
    # Matches are not independent, so calibrate the noisy-OR score on reviewed pairs with the same combination.
    scored = _with_reliability(
        materialize(candidates, "candidates"), ["cases"], identity_labels
    )
    score = F.round(F.col("reliability") / F.col("people"), 6).alias("score")
    merges = scored.select(
        "src",
        "dst",
        score,
        "shared_clues",
        F.array_distinct("cases.evidence").alias("evidence"),
    )
    return merges.filter(F.col("score") >= min_score)


def drop_refuted_merges(merges: DataFrame, identity_labels: DataFrame) -> DataFrame:
    """Drop the merges refuted by the labels from :func:`identity_verdicts`.

    Returns (identity_a, identity_b, score, shared_clues, evidence, is_confirmed).
    """
    unrefuted = merges.join(identity_labels, ["src", "dst"], "left").filter(
        ~F.col("agreed").eqNullSafe(False)
    )
    suggestions = unrefuted.withColumn(
        "is_confirmed", F.col("agreed").isNotNull()
    ).drop("agreed")
    return suggestions.withColumnsRenamed({"src": "identity_a", "dst": "identity_b"})


def evaluate_merges(merges: DataFrame, identity_labels: DataFrame) -> DataFrame:
    """Return one row (confirmed, refuted, precision, recall) over held-out labels from :func:`identity_verdicts`."""
    is_match = F.col("agreed")
    is_suggested = F.col("score").isNotNull()
    return (
        identity_labels.dropna()
        .join(merges, ["src", "dst"], "left")
        .agg(
            F.count_if(is_match).alias("confirmed"),
            F.count_if(~is_match).alias("refuted"),
            F.try_divide(
                F.count_if(is_match & is_suggested), F.count_if(is_suggested)
            ).alias("precision"),
            F.try_divide(
                F.count_if(is_match & is_suggested), F.count_if(is_match)
            ).alias("recall"),
        )
    )


def _identity_match_keys(members: DataFrame, records: DataFrame) -> DataFrame:
    """Return (clue, identity_id, weight), summing member weights. Keys found only in a record have weight 0."""
    links = accepted_links(
        records_to_links(
            records.withColumn("names", F.array("full_name")), _RECORDS_WITH_NAMES
        )
    )
    links = links.withColumn("node", identifier_key("left_type", "left_value"))
    accounts = members.filter(key_type("node") == ACCOUNT).select("node", "identity_id")
    record_values = lookup(links, accounts, "node", "inner")
    identifiers = members.select("id_type", "id_value", "identity_id", "weight").union(
        record_values.select("right_type", "right_value", "identity_id", F.lit(0))
    )
    match_keys = with_match_key(identifiers, "id_type", "id_value")
    return materialize(
        match_keys.groupBy("clue", "identity_id").agg(F.sum("weight").alias("weight")),
        "clues",
    ).dropna()


def _exact_match_pairs(match_keys: DataFrame) -> DataFrame:
    """Pair each match key's primary (highest-weight) identity with every other identity that has the key.

    Returns (src, dst, evidence, holders), with identity IDs ordered so that ``src < dst``.
    """
    hashed = match_keys.withColumn("spelling", F.xxhash64("clue"))
    duplicate_hashes = materialize(
        hashed.groupBy("spelling").count().filter("count > 1"), "repeated-clues"
    )
    match_keys = (
        BloomFilter(duplicate_hashes, "spelling")
        .passing(hashed, "spelling")
        .drop("spelling")
    )
    primary_identity = F.max(F.struct("weight", "identity_id"))
    primaries = match_keys.groupBy("clue").agg(
        primary_identity.alias("main"), F.count("*").alias("holders")
    )
    match_type = (
        F.when(F.col("weight") > 0, "spelling")
        .when(F.col("main.weight") > 0, "record")
        .otherwise("two records")
    )
    return _as_pairs(
        lookup(match_keys, primaries.filter("holders > 1"), "clue", "inner"), match_type
    )


def _typo_match_pairs(match_keys: DataFrame) -> DataFrame:
    """Like :func:`_exact_match_pairs`, for values that differ by one substitution, insertion or deletion.

    Each value gets two blocking keys per position: one with a wildcard replacing the character, and one
    with a wildcard inserted. Two values at edit distance 1 share a blocking key.
    """
    text = F.col("text")
    eligible = match_keys.filter(key_type("clue").isin(*_TYPED_KINDS)).withColumn(
        "text", key_value("clue")
    )
    eligible = eligible.filter(F.length(text).between(*_TYPED_LENGTHS))
    exploded = _with_shared_stems(eligible).withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(text)))
    )
    kind = key_type("clue")
    prefix = F.left(text, "place")
    suffixes = (F.substr(text, F.col("place") + offset) for offset in (1, 2))
    blocks = (
        F.when(
            F.array_contains("stems", _stem_hash(kind, prefix, suffix)),
            F.xxhash64(kind, prefix, suffix),
        )
        for suffix in suffixes
    )
    entries = (
        exploded.withColumn("block", F.explode(F.array_distinct(F.array(*blocks))))
        .drop("stems", "place")
        .dropna()
    )
    has_multiple_values = F.min(F.xxhash64(text)) != F.max(F.xxhash64(text))
    block_stats = entries.groupBy("block").agg(
        F.count("*").alias("holders"), has_multiple_values.alias("is_mixed")
    )
    block_stats = materialize(
        block_stats.filter("is_mixed").select("block", "holders"), "typo-blocks"
    )
    entries = materialize(
        lookup(entries, block_stats, "block", "inner"), "typo-entries"
    )
    primaries = entries.groupBy("block").agg(
        F.max(F.struct("weight", "identity_id", "text")).alias("main")
    )
    match_type = F.when(
        extract_digits(text) == extract_digits("main.text"), "typo"
    ).otherwise("digit")
    pairs = lookup(entries, primaries, "block", "inner").filter(
        F.levenshtein(text, "main.text", 1) == 1
    )
    return (
        _as_pairs(pairs, match_type)
        .groupBy("src", "dst", "evidence")
        .agg(F.max("holders").alias("holders"))
    )


def _with_shared_stems(match_keys: DataFrame) -> DataFrame:
    """Keep the rows whose value shares a stem with another value, and add the shared stem hashes as ``stems``.

    A stem is the value itself or a single-character deletion of it. All values in a block have that block's stem,
    so only blocks with a shared stem can produce a pair. Few stems are shared, and finding them shuffles two
    hashes per character instead of two full rows.
    """
    kind, text = F.col("kind"), F.col("text")
    distinct_keys = match_keys.select("clue").distinct()
    exploded = distinct_keys.select(
        F.xxhash64("clue").alias("spelling"),
        key_type("clue").alias("kind"),
        key_value("clue").alias("text"),
    ).withColumn("place", F.explode(F.sequence(F.lit(0), F.length(text))))
    pos, one = F.col("place"), F.lit(1)
    # Deleting any character from a run of identical characters gives the same stem.
    is_run_end = (pos == F.length(text)) | (
        F.substr(text, pos + 1, one) != F.substr(text, pos + 2, one)
    )
    shared_stems = (
        exploded.filter(is_run_end)
        .select(
            "spelling",
            _stem_hash(kind, F.left(text, pos), F.substr(text, pos + 2)).alias("stem"),
        )
        .withColumn("spellings", F.count("*").over(Window.partitionBy("stem")))
        .filter("spellings > 1")
        .groupBy("spelling")
        .agg(F.collect_list("stem").alias("stems"))
    )
    hashed = match_keys.withColumn("spelling", F.xxhash64("clue"))
    candidates = lookup(
        hashed, materialize(shared_stems, "shared-stems"), "spelling", "inner"
    )
    return materialize(candidates.drop("spelling"), "near-spellings")


def _stem_hash(kind: Column, prefix: Column, suffix: Column) -> Column:
    return F.xxhash64(kind, F.concat(prefix, suffix))


def _as_pairs(matches: DataFrame, match_type: Column) -> DataFrame:
    pairs = matches.select(
        F.col("identity_id").alias("src"),
        F.col("main.identity_id").alias("dst"),
        F.concat_ws(": ", key_type("clue"), match_type).alias("evidence"),
        "holders",
    )
    return orient_edges(drop_self_loops(pairs))


def identity_verdicts(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return (src, dst, agreed): the majority vote on ``same_person`` for each pair of identities, or null on a tie."""
    labels = materialize(labels.select("src", "dst", "same_person"), "verdicts")
    reviewed_members = BloomFilter(ends(labels), "node").passing(
        members.select("node", "identity_id"), "node"
    )
    resolved = lookup_endpoints(labels, reviewed_members, "inner")
    pairs = resolved.select("src_identity_id", "dst_identity_id", "same_person").toDF(
        "src", "dst", "same_person"
    )
    margin = F.count_if("same_person") - F.count_if(~F.col("same_person"))
    return (
        orient_edges(drop_self_loops(pairs))
        .groupBy("src", "dst")
        .agg(F.when(margin != 0, margin > 0).alias("agreed"))
    )


def _with_reliability(
    pairs: DataFrame, group_cols: list[str], identity_labels: DataFrame
) -> DataFrame:
    """Add ``reliability``: the confirmed match rate per ``group_cols`` group, smoothed towards ``prior``."""
    grouped = pairs.join(identity_labels, ["src", "dst"]).groupBy(group_cols)
    counts = grouped.agg(
        F.count_if("agreed").alias("confirmed"), F.count("agreed").alias("decided")
    )
    smoothed_confirmed = (
        F.zeroifnull("confirmed") + F.col("prior") * _PRIOR_PSEUDO_COUNT
    )
    reliability = smoothed_confirmed / (F.zeroifnull("decided") + _PRIOR_PSEUDO_COUNT)
    return lookup(pairs, materialize(counts, "verdict-counts"), group_cols).withColumn(
        "reliability", reliability
    )
