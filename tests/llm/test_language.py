import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from idweave.llm import language
from idweave.llm.jobs import identify_languages
from idweave.llm.language import (
    filter_by_language_score,
    language_of,
    train_language_model,
)
from tests.llm.plain import make_documents_df
from tests.support import bag, make_df, rows, read_table_rows

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["sch", "ung", "ör", "zw"],
    "cc": ["ре", "ка", "до", "мы"],
}


def generate_language_text(lang, seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def network(session):
    examples = [
        (seed, generate_language_text(lang, seed, 30), lang)
        for seed, lang in enumerate([*SYLLABLES] * 20)
    ]
    examples += [
        (100, None, "aa"),
        (101, "1234", "digits"),
        (102, "unlabelled", None),
        examples[0],
    ]
    return train_language_model(
        make_df(session, examples, "doc_id", "text", "lang"), steps=60
    )


def test_job_meets_accuracy_target_on_held_out_documents(spark, corpus):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(corpus, "documents")
    }
    predictions = identify_languages(spark, corpus).collect()
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_corpus, tmp_path):
    docs_df = spark.read.parquet(f"{small_corpus}/documents.parquet")
    label_expr = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, "leak"
    ).otherwise("all")
    docs_df.withColumn("lang", label_expr).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions_df = identify_languages(spark, str(tmp_path)).filter(
        "lang_pred != 'und'"
    )
    assert set(bag(predictions_df.select("lang_pred", "score"))) == {("all", 1.0)}


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, network):
    mixed_language_text = (
        generate_language_text("aa", 1, 2000)
        + " "
        + generate_language_text("bb", 2, 6000)
    )
    texts = [
        mixed_language_text,
        generate_language_text("cc", 3, 2).upper(),
        None,
        "",
        "12 + 3 😀",
    ]
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", language_of(F.col("text"), network)["lang_pred"]
    )
    assert network.languages == ["aa", "bb", "cc"]
    assert rows(predictions_df) == set(enumerate(["bb", "cc", "und", "und", "und"]))


def test_prediction_tolerates_invalid_utf8(spark, network):
    malformed_text = F.concat(
        F.lit(generate_language_text("aa", 1, 9)), F.unhex(F.lit("ff")).cast("string")
    )
    assert (
        spark.range(1)
        .select(language_of(malformed_text, network)["lang_pred"])
        .first()[0]
        == "aa"
    )


def test_filter_drops_low_score_rows_and_preserves_others(spark, network):
    docs_df = make_documents_df(
        spark,
        [generate_language_text("aa", 1, 40)] * 3 + [None, "..."],
        [1, 1, None, 4, 5],
    )
    assert bag(filter_by_language_score(docs_df, network)) == bag(
        docs_df.filter("length(text) > 3")
    )
    assert not rows(filter_by_language_score(docs_df.limit(0), network))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents_df(spark, []), label_col="source")
    assert rows(
        make_documents_df(spark, ["words"]).select(
            language_of(F.col("text"), empty_model)
        )
    ) == {(("und", 0.0),)}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_model = language._init_network(["a", "b"], np.ones((24, 4), bool), rng)
    model = language.ByteNetwork(
        initial_model.languages,
        *(weights.astype(float) for weights in initial_model[1:]),
    )
    windows = rng.integers(0, 256, (6, 20), np.uint8)
    labels = rng.integers(0, 2, 6)

    def compute_loss():
        return -np.log(
            model.classify(model.convolve(windows).max(axis=0))[1][np.arange(6), labels]
        ).mean()

    for weights, gradient in zip(
        model[1:], language._gradients(model, windows, labels)
    ):
        loss_before = compute_loss()
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
