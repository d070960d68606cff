from datetime import date, datetime

import pytest

from tallyard.cli import JOBS, build_parser, main
from tests.support import (
    append_to_tables,
    feb,
    make_payload_row,
    read_parquet_rows,
    read_text_lines,
)


def parse_cli_args(*argv):
    return vars(build_parser().parse_args(argv))


def test_job_runs_and_saves_result(spark, tables, out, tmp_path):
    append_to_tables(
        tables, order_payloads=[make_payload_row(1, '{"a": 2.5}', feb(3, 9))]
    )
    main(
        [
            "latest_day_order_run",
            tables,
            out,
            "--as-of",
            "2025-02-04T00:05",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert read_text_lines(f"{out}/report") == ["Total order value is: 2.50"]
    assert read_parquet_rows(spark, str(tmp_path / "result"), "run_date") == [
        (date(2025, 2, 3),)
    ]


def test_streaming_job_exits_when_source_table_is_missing(spark, tables, out):
    with pytest.raises(SystemExit, match="stream_order_ledger: There is no table at"):
        main(["stream_order_ledger", tables, out])


def test_arguments_are_parsed_as_job_parameter_types():
    assert parse_cli_args("log_rotation", "in", "out", "--limits", "5", "7")[
        "limits"
    ] == [5, 7]
    assert (
        parse_cli_args("environment_deploy", "in", "out", "--no-plugins")["plugins"]
        is False
    )
    assert parse_cli_args("daily_order_report", "in", "out")["day"] is None
    assert parse_cli_args("missing_runs", "in", "--as-of", "2025-02-04T00:05")[
        "as_of"
    ] == datetime(2025, 2, 4, 0, 5)


def test_time_arguments_do_not_fall_back_to_default_period(capsys):
    with pytest.raises(SystemExit):
        parse_cli_args("missing_runs", "in")
    assert "--as-of" in capsys.readouterr().err
    assert parse_cli_args("stream_silent_jobs", "in", "out")["end"] is None


def test_keys_are_read_from_files_and_not_leaked_in_errors(tmp_path, capsys):
    # Both keys are dummy test values; the second is too short.
    (tmp_path / "good").write_text("ab" * 32 + "\n")
    (tmp_path / "bad").write_text("c0ffee")
    assert (
        parse_cli_args(
            "password_encryption", "in", "out", "--key", str(tmp_path / "good")
        )["key"].secret
        == b"\xab" * 32
    )
    with pytest.raises(SystemExit):
        parse_cli_args(
            "password_encryption", "in", "out", "--key", str(tmp_path / "bad")
        )
    assert "c0ffee" not in capsys.readouterr().err


def test_help_includes_docstring_summary_for_every_job(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out
