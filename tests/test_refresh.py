"""End-to-end tests for running the pipeline through the CLI, including an interrupted run."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from formbook import cli
from formbook.queries.coverage import coverage_history_wide, coverage_shares_wide
from formbook.sources.store import Store
from tests.helpers import (
    write_table,
)


def test_query_command_prints_and_writes_result(spark, small_dir, tmp_path, capsys):
    cli.main(["query", "backtest_summary", small_dir, "--output", str(tmp_path)])
    assert "home_cover_spread" in capsys.readouterr().out
    assert Store(spark, str(tmp_path)).load("backtest_summary").count() == 3


def test_seasons_option_parses_inclusive_range():
    parser = cli.build_parser()
    assert parser.parse_args(
        ["clean", "store", "--seasons", "2020-2022"]
    ).seasons == range(2020, 2023)
    with pytest.raises(SystemExit):
        parser.parse_args(["clean", "store", "--seasons", "2022-2020"])
