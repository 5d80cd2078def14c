from __future__ import annotations

from cohortspark.llm.__main__ import main
from tests.llm.corpus import read_input_table


def test_runs_query_and_writes_output(spark, data_root, tmp_path):
    main(
        [
            "document_quality",
            "--input",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "quality"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "quality")).count() == len(
        read_input_table(data_root / "sf0.001")
    )
