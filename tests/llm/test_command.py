from tallyhouse.llm.__main__ import main
from tests.llm.samples import documents
from tests.support import values


def test_cli_runs_named_query_and_writes_result(spark, tmp_path):
    documents(spark, ["one two", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        ["token_counts", "--tables", str(tmp_path), "--out", str(tmp_path / "out")],
        spark,
    )
    result_df = spark.read.parquet(str(tmp_path / "out"))
    assert values(result_df, "n_bytes", "n_tokens") == [(0, 0), (7, 2)]
