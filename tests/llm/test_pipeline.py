import pytest

import corpus_pipeline
from idweave.llm.jobs import default_tokenizer
from tests.llm.test_packing import count_sequences, reference_pieces
from tests.support import read_table_rows


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, small_corpus, tmp_path
):
    source_rows = read_table_rows(small_corpus, "documents")
    words = [
        word
        for row in source_rows
        if row["lang"] == "en"
        for word in row["text"].split()
        if word.isalpha()
    ]
    clean_texts = {doc_id: " ".join(words[doc_id::40][:300]) for doc_id in range(30)}
    benchmark_text = read_table_rows(small_corpus, "benchmark")[0]["text"]
    # The password is a dummy value, not a real credential.
    secret_template = clean_texts.pop(28) + " password={} the end"
    texts_to_drop = {
        40: None,
        41: "1234 5678",
        42: clean_texts[1],
        43: clean_texts[2] + " and more",
        44: f"{clean_texts.pop(29)} {benchmark_text}",
    }
    texts = {
        **clean_texts,
        **texts_to_drop,
        28: secret_template.format("c41d7e09b3a6f2580e"),
    }
    doc_rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([*doc_rows, doc_rows[0]], schema).coalesce(2).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.read.parquet(f"{small_corpus}/benchmark.parquet").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    original_conf = spark.conf.getAll
    packed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert spark.conf.getAll == original_conf
    expected = reference_pieces(
        {**clean_texts, 28: secret_template.format("[SECRET]")},
        default_tokenizer(),
        4096,
    )
    assert sorted((*row[:4], bytes(row.ids)) for row in packed_rows) == list(expected)
    assert (
        count_sequences(packed_rows, 4096)
        <= sum(row.length for row in packed_rows) // 4096 + 2
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_preserve_schema_on_empty_input(spark, small_corpus, name, stage):
    docs_df = (
        spark.read.parquet(f"{small_corpus}/documents.parquet")
        .limit(0)
        .selectExpr("*", "1 AS row", "2 AS score")
    )
    result_df = stage(spark, docs_df, small_corpus)
    assert result_df.count() == 0
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
