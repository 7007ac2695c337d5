"""Tests for the text operators' CLI."""

import pytest

from homeward.llm.__main__ import main
from tests.llm.support import read_parquet_rows
from tests.support import collect_sorted_rows


def test_writes_output_and_reports_missing_table(spark, sample, tmp_path, capsys):
    output = str(tmp_path / "result")
    main(["contamination", "--data", str(sample), "--output", output])
    assert collect_sorted_rows(spark.read.parquet(output), "doc_id") == sorted(
        read_parquet_rows(sample, "documents", "doc_id")
    )
    with pytest.raises(SystemExit, match="1"):
        main(["contamination", "--data", str(tmp_path), "--output", output])
    assert "table documents not found" in capsys.readouterr().err
