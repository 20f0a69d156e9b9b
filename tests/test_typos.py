"""Tests for fuzzy matching of identifiers at edit distance one. All email addresses are synthetic."""

from idweave.learning import suggestions
from tests.brute_force import digest
from tests.support import make_df, rows

SIMILAR_EMAILS = {
    "a": "anna.miller@post.example",
    "b": "ana.miller@post.example",
    "c": "bert.stone@post.example",
    "d": "bert.stine@post.example",
    "e": "cleo.marsh@post.example",
    "f": "cleo.marsh@post.examples",
    "g": "dora.field@post.example",
    "h": "odra.field@post.example",
}


def test_matches_typos_without_exploding_join_input_per_character(spark, monkeypatch):
    emails = SIMILAR_EMAILS | {
        str(i): f"{digest(str(i))}@post.example" for i in range(200)
    }
    match_keys = [
        (f"email::{email}", identity_id, 10) for identity_id, email in emails.items()
    ]
    join_input_counts = []
    original_lookup = suggestions.lookup

    def lookup_spy(df, *args):
        join_input_counts.append(df.count())
        return original_lookup(df, *args)

    monkeypatch.setattr(suggestions, "lookup", lookup_spy)
    result = suggestions._typo_match_pairs(
        make_df(spark, match_keys, "clue", "identity_id", "weight")
    )
    assert rows(result) == {(*pair, "email: typo", 2) for pair in ("ab", "cd", "ef")}
    assert max(join_input_counts) <= len(match_keys)
