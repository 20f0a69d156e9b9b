from idweave.llm.__main__ import main
from tests.support import rows, read_table_rows


def test_runs_job_by_name_and_writes_output(spark, small_corpus, tmp_path):
    main(["format_conversations", small_corpus, "--output", str(tmp_path)])
    expected = {
        (turn["conv_id"],) for turn in read_table_rows(small_corpus, "conversations")
    }
    assert (
        rows(spark.read.parquet(str(tmp_path / "result")).select("conv_id")) == expected
    )
