"""Tests that a staged pipeline deletes its intermediate tables once consumed and leaves other tables intact."""

import pytest

from formbook.sources.scratch import shared_folder, materialize, run_stages
from tests.helpers import column, data_files


def get_table_names(files):
    return {path.parent.name.partition("-")[0] for path in files}


def doubled(rows):
    return materialize(rows, "working").selectExpr("2 * id AS id")


def test_run_stages_deletes_consumed_intermediates_and_preserves_caller_tables(spark):
    rows = materialize(spark.range(3), "given")
    scratch_dir = shared_folder(spark)
    tables_per_stage = []
    files_before = data_files(scratch_dir)

    def record_tables_and_double(df):
        tables_per_stage.append(get_table_names(data_files(scratch_dir) - files_before))
        return doubled(df)

    result_df = run_stages(
        rows,
        [(name, record_tables_and_double) for name in ("first", "second", "third")],
    )
    assert tables_per_stage == [set(), {"first"}, {"second"}] and get_table_names(
        data_files(scratch_dir) ^ files_before
    ) == {"third"}
    assert (column(rows, "id", by="id"), column(result_df, "id", by="id")) == (
        [0, 1, 2],
        [0, 8, 16],
    )


def test_run_stages_can_be_nested(spark):
    files_before = data_files(shared_folder(spark))
    result_df = run_stages(
        spark.range(3),
        [("outer", lambda rows: run_stages(rows, [("inner", doubled)] * 2))],
    )
    assert column(result_df, "id", by="id") == [0, 4, 8]
    assert get_table_names(data_files(shared_folder(spark)) ^ files_before) == {"outer"}


def test_failure_preserves_output_of_last_completed_stage(spark):
    files_before = data_files(shared_folder(spark))
    with pytest.raises(ZeroDivisionError):
        run_stages(spark.range(3), [("first", doubled), ("second", lambda _: 1 / 0)])
    assert get_table_names(data_files(shared_folder(spark)) ^ files_before) == {"first"}
