"""Test the command-line interface."""

import pytest

from ledgerloom.catalog import queries
from ledgerloom.cli import main
from tests.comparison import assert_matches_named_sql


@pytest.mark.parametrize("name", queries())
def test_every_query_prints_help(capsys, name):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert "--source" in capsys.readouterr().out


def test_passes_options_to_query_and_saves_result(spark, messy, tmp_path):
    output_path = str(tmp_path / "alerts")
    main(
        [
            "balance_ratio_check",
            "--source",
            messy,
            "--last-day",
            "2024-04-30",
            "--save",
            output_path,
        ]
    )
    assert_matches_named_sql(
        spark.read.parquet(output_path), messy, "balance_ratio_check"
    )


def test_missing_source_table_prints_error_and_exits_nonzero(spark, capsys, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        main(["dated_invoices", "--source", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "has no invoices.parquet" in capsys.readouterr().err
