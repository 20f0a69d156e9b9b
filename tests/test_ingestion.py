"""Tests for ingestion guarantees that the reference SQL cannot express."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from idweave.functions.link_details import string_entries
from idweave.operators.dictionary import extend_dictionary
from idweave.plans.common_sql import VALID_LINK_CONDITION
from idweave.plans.ingestion import (
    extend_type_dictionary,
    prepare_links,
    quarantine_bad_links,
)
from idweave.sources.tables import read_table
from tests.odd_rows import EDGE_CASE_JSON
from tests.support import assert_matches_sql, bag, make_df, link, make_links_df, rows


def test_union_of_accepted_and_quarantined_rows_equals_input(spark, data_dir, tmp_path):
    quarantine_bad_links(spark, data_dir, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert bag(accepted_df) + bag(quarantined_df.drop("reason")) == bag(
        read_table(spark, data_dir, "id_links")
    )


def test_prepared_link_ids_depend_only_on_identifier(spark, data_dir):
    prepared_df = prepare_links(spark, data_dir)
    expected_sql = f"""
        SELECT left_type, left_value, 10 AS left_weight, right_type, right_value, 10 AS right_weight,
               link_date, source_name, 10 AS link_weight
        FROM id_links WHERE {VALID_LINK_CONDITION}"""
    assert_matches_sql(prepared_df.drop("left_id", "right_id"), expected_sql, data_dir)
    for side in ("left", "right"):
        for id_type, id_value, node_id in bag(
            prepared_df.select(f"{side}_type", f"{side}_value", f"{side}_id")
        ):
            assert (
                node_id
                == xxh64_intdigest(f"{id_type}::{id_value}".encode(), seed=42) >> 11
            )


def test_extend_dictionary_is_idempotent(spark, data_dir, tmp_path):
    first_df = extend_type_dictionary(spark, data_dir, str(tmp_path))
    second_df = extend_dictionary(
        spark.read.parquet(str(tmp_path / "id_types")),
        read_table(spark, data_dir, "id_links"),
    )
    assert rows(second_df.select("id_type", "type_code")) == rows(
        first_df.select("id_type", "type_code")
    )


def test_new_types_get_null_code_when_codes_are_exhausted(spark):
    existing_types = [
        (f"t{code}", code, 1) for code in range(1, 1024) if code not in (7, 1000)
    ]
    links_df = make_links_df(spark, [link("c=1", "a=1"), link("b=1", "t1=1")])
    extended_df = extend_dictionary(
        make_df(spark, existing_types, "id_type", "type_code", "type_rank"), links_df
    )
    assert rows(extended_df.filter("is_new").select("id_type", "type_code")) == {
        ("a", 7),
        ("b", 1000),
        ("c", None),
    }


def parse_strict_json_strings(text):
    """Return the string-valued entries of a valid JSON object, using the first value of each duplicate key."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(
            text,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
            parse_constant=reject_constant,
        )
    except ValueError:
        return set()
    return (
        {entry for entry in document.items() if isinstance(entry[1], str)}
        if isinstance(document, dict)
        else set()
    )


def test_json_entries_match_strict_parser_on_malformed_input(spark):
    # Synthetic JSON, intentionally corrupted by replacing a substring.
    seed_texts = [
        *EDGE_CASE_JSON,
        '{"a":"x","a":"y","b":{"k":1,"k":2},"c":"z"}',
        '{"a":"x","b":NaN}',
        '{"a":"x","b":01}',
    ]
    texts = set(seed_texts)

    @settings(max_examples=1500, derandomize=True, database=None, deadline=None)
    @given(
        st.sampled_from(seed_texts),
        st.integers(0, 60),
        st.integers(0, 4),
        st.text('{}[]",:\\ s1\n', max_size=3),
    )
    def add_mutation(text, start, length, replacement):
        texts.add(text[:start] + replacement + text[start + length :])

    add_mutation()
    parsed_df = make_df(spark, [(text,) for text in texts], "text").select(
        "text", string_entries("text")
    )
    assert {text: set(entries or ()) for text, entries in rows(parsed_df)} == {
        text: parse_strict_json_strings(text) for text in texts
    }
