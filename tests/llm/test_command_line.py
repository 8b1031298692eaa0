"""Tests for the corpus report CLI."""

from tallyfx.llm.__main__ import main
from tests.llm.corpora import documents
from tests.support.comparison import collect_sorted_rows


def test_prints_report_or_writes_parquet(spark, tmp_path, capsys):
    documents(spark, [(1, "Released under the MIT License.")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["license_statements", "--data", str(tmp_path)])
    assert "MIT" in capsys.readouterr().out
    main(
        [
            "license_statements",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "found"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "found")), "doc_id", "license"
    ) == [(1, "MIT")]
