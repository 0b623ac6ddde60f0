import pytest

from brackish.llm import jobs
from brackish.llm.__main__ import main
from brackish.sources.datasets import Output
from tests.helpers import assert_rows
from tests.llm.helpers import json_token_ids, read_table_rows


def test_publishes_job_output_using_tokenizer_dir_option(
    spark, small_data, tmp_path, monkeypatch
):
    documents = read_table_rows(small_data, "documents", "doc_id", "text")
    expected = [(doc_id, len(json_token_ids(text))) for doc_id, text in documents]
    tokenizer_dir = str(jobs.tokenizer_file("json").parent)
    monkeypatch.delenv("TOKENIZER_DIR")

    argv = ["document_token_counts", "--data", small_data, "--output", str(tmp_path)]
    with pytest.raises(SystemExit, match="set TOKENIZER_DIR"):
        main(argv)
    main([*argv, "--tokenizer-dir", tokenizer_dir])
    published_df = Output(spark, str(tmp_path)).dataset("document_token_counts").read()
    assert_rows(published_df.select("doc_id", "n_tokens"), expected)


@pytest.mark.parametrize("name", jobs.JOBS)
def test_missing_table_exits_with_error_message(spark, tmp_path, name):
    with pytest.raises(SystemExit, match=r"has no \w+\.parquet"):
        main([name, "--data", str(tmp_path)])
