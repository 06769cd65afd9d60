from pathlib import Path

import pytest

from snaplake.cli import main
from tests.builders import DAY_1, make_response_logs, to_multiset, page


def run(command: str) -> None:
    main(command.split())


def test_running_stages_separately_matches_refresh(spark, root, capsys):
    for name, log_df in zip(
        ("meta", "pages"),
        make_response_logs(spark, {1: [page("a", "b", country="Ay")]}),
    ):
        log_df.write.parquet(f"{root}/{name}")
    input_args = (
        f"--meta {root}/meta --responses {root}/pages --extract-date 2025-07-02"
    )
    run(f"bronze {input_args} --dest {root}/bronze")
    run(f"archive --table {root}/bronze --before 2025-07-03")
    run(f"silver --src {root}/bronze --dest {root}/silver --process-date 2025-07-01")
    run(f"compact --table {root}/silver")
    run(f"retain --table {root}/silver --archive {root}/archive")
    run(f"gold --src {root}/silver --dest {root}/gold --process-date 2025-07-01")
    run(
        f"gold --src {root}/silver --dest {root}/gold --process-date 2025-07-01 --as-of 2025-01-01"
    )
    run(f"recover --table {root}/gold")
    run(f"rollback --table {root}/gold --process-date 2025-07-01")
    run(f"refresh {input_args} --lake {root}/lake --on-failed-page withhold")
    for gold_path in ("gold", "lake/gold"):
        assert to_multiset(spark.read.parquet(f"{root}/{gold_path}")) == {
            (None, "Ay", 2, DAY_1): 1
        }
    for layer, expected_dates in (
        ("bronze", "extract_date: 2025-07-02"),
        ("gold", "process_date: 2025-07"),
    ):
        run(f"show --table {root}/{layer}")
        output = capsys.readouterr().out
        assert expected_dates in output and "Ay|" in output


def test_pull_logs_attempts_when_no_response_is_received(spark, root):
    run(
        f"pull --base-url ftp://a.example --logs {root} --extract-date 2025-07-02 --attempts 1"
    )
    assert to_multiset(
        spark.read.parquet(f"{root}/meta_responses"), "attempt", "status"
    ) == {(1, None): 1}


def test_query_writes_result_to_output_path(spark, root, sample_dir):
    run(f"query layer_preview --data {sample_dir} --out {root}/preview")
    assert spark.read.parquet(f"{root}/preview").count() == 20


def test_invalid_input_exits_with_error_message(spark, root):
    Path(root, "page.json").write_text('[{"id": "a"}]\n')
    with pytest.raises(SystemExit, match="Missing columns in input data: address_1"):
        run(f"silver --src {root} --dest {root}/silver --process-date 2025-07-01")


def test_invalid_date_is_rejected_before_command_runs():
    with pytest.raises(SystemExit):
        run("gold --src a --dest b --process-date ../x")
