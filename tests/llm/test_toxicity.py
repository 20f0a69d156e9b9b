from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from idweave.llm.jobs import score_toxicity
from idweave.llm.toxicity import predict_toxicity, train_toxicity_model
from tests.llm.plain import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import make_df, rows, read_table_rows


def score_texts(spark, model, texts):
    scores_df = make_documents_df(spark, texts).select(
        "doc_id", predict_toxicity(F.col("text"), model)
    )
    return np.array([score for _, score in sorted(scores_df.collect())])


def train_model(spark, examples, **train_kwargs):
    labels_df = make_df(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        "doc_id",
        "toxic",
    )
    return train_toxicity_model(
        make_documents_df(spark, [text for text, _ in examples]),
        labels_df,
        **train_kwargs,
    )


def test_job_meets_precision_and_recall_targets_on_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(corpus_dir, "labels")
    }
    predictions = score_toxicity(spark, corpus_dir).collect()
    assert len(predictions) == len(read_table_rows(corpus_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in labels
    ]
    y_pred, y_true = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.9 and y_pred[y_true == 1].mean() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, small_corpus, tmp_path):
    docs_df = spark.read.parquet(f"{small_corpus}/documents.parquet")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = docs_df.selectExpr(
        "doc_id", "int(crc32(string(doc_id)) % 3 = 1) AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert rows(score_toxicity(spark, str(tmp_path)).select("score").distinct()) == {
        (0.5,)
    }


@pytest.mark.parametrize("rank, learns", [(8, True), (0, False)])
def test_learning_pairwise_interactions_requires_latent_factors(spark, rank, learns):
    # Synthetic examples where the label depends on a word pair, so no single word is predictive.
    def make_example(seed, verb, target):
        return [*generate_words(seed, 15), verb, target], int(
            (verb == "crush") == (target == "neighbours")
        )

    cases = list(product(["crush", "praise"], ["neighbours", "cruelty"]))
    model = train_model(
        spark,
        [make_example(seed, *case) for seed, case in enumerate(cases * 60)],
        rank=rank,
    )
    texts, labels = zip(
        *(make_example(seed, *case) for seed, case in enumerate(cases * 10, 1000))
    )
    assert (
        np.mean((score_texts(spark, model, texts) >= 0.7) == labels) >= 0.95
    ) == learns


def test_detects_toxicity_at_end_of_long_text_and_scores_edge_cases(spark):
    # "insult" is a placeholder for a real toxic term.
    examples = [
        (generate_words(seed, 20 + 9 * seed) + ["insult"] * 3 * (seed % 2), seed % 2)
        for seed in range(100)
    ]
    model = train_model(
        spark, [*examples, (None, 0), ("unlabelled", None), examples[0]]
    )
    scores = score_texts(
        spark,
        model,
        [
            generate_words(500, 20_000) + ["Insult!"] * 200,
            generate_words(500, 20_000),
            *EDGE_CASE_TEXTS,
        ],
    )
    assert scores[0] >= 0.7 and (scores[1:] < 0.5).all()


def test_model_trained_on_empty_input_returns_neutral_scores(spark):
    empty_df = make_documents_df(spark, [])
    model = train_toxicity_model(empty_df, empty_df.selectExpr("doc_id", "1 AS toxic"))
    assert score_texts(spark, model, ["words", None]).tolist() == [0.5, 0.5]
    assert not len(score_texts(spark, model, []))
