"""Tests for the log jobs, using small synthetic logs."""

import json
import random
import zipfile
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tallyard.plans import logs
from tallyard.plans.logs import sql, templates
from tallyard.plans.logs.storage import get_current_archive_dir
from tests.support import (
    assert_matches_sql,
    make_attempt,
    list_data_files,
    append_to_tables,
    feb,
    make_log_line,
    format_log_record,
    collect_rows,
    sha256,
    sql_rows,
    read_parquet_rows,
    read_text_lines,
)

TABLE_NAMES = ["orders", "refunds", "stock", "routes", "meters"]


def make_long_log():
    """Build a multi-block log with line number gaps, duplicates and an entry longer than a block."""
    rng = random.Random(4)
    lines = []
    for line_no in sorted(rng.sample(range(-50, 9000), 3000)):
        is_record = not (line_no < 1100 or 3000 < line_no < 6000) and rng.random() < 0.3
        text = (
            format_log_record(f"é {line_no}")
            if is_record
            else rng.choice([None, "", f"  at {line_no}"])
        )
        lines.append(make_log_line(1, line_no, text, feb(1, second=rng.randrange(3))))
    return lines + lines[::5] + [make_log_line(2, 1, "alone")]


def test_multi_block_log_results_match_sql(spark, tables, many_tasks):
    append_to_tables(tables, task_logs=make_long_log())
    assert_matches_sql(
        logs.multiline_log_records(spark, tables), sql.MULTILINE_LOG_RECORDS_SQL, tables
    )
    assert_matches_sql(logs.log_rotation(spark, tables), sql.LOG_ROTATION_SQL, tables)
    assert_matches_sql(
        logs.log_archive_export(spark, tables), sql.LOG_ARCHIVE_EXPORT_SQL, tables
    )


def test_rotation_retains_latest_files_despite_file_number_gaps(spark, tables, out):
    append_to_tables(
        tables,
        task_logs=[
            make_log_line(1, n, text)
            for n, text in enumerate(["a" * 9, "b" * 35, None, "é"])
        ]
        * 2,
    )
    logs.log_rotation(spark, tables, out, limits=[10], keep_files=2)
    assert read_parquet_rows(spark, f"{out}/kept", "file_no", "line_text") == [
        (1, "b" * 35),
        (4, None),
        (4, "é"),
    ]


def test_failure_cause_is_last_unindented_exception(spark, tables):
    lines_by_job = {
        1: ["AError: x", "a.b.Exception: y: z\r", " BError", "CError:", "Errors"],
        2: ["Error"],
        3: ["DError: "],
    }
    append_to_tables(
        tables,
        task_runs=[make_attempt(job, run_state="failed") for job in (1, 2, 3, 4)],
        task_logs=[
            make_log_line(job, n, text)
            for job, log in lines_by_job.items()
            for n, text in enumerate(log)
        ]
        * 2,
    )
    assert collect_rows(
        logs.failure_causes(spark, tables),
        "job_id",
        "n_lines",
        "exception_name",
        "detail",
    ) == [
        (1, 5, "a.b.Exception", "y: z\r"),
        (2, 1, "Error", None),
        (3, 1, "DError", ""),
        (4, 0, None, None),
    ]


def test_log_filing_rerun_overwrites_only_target_partition(spark, tables, out):
    def make_line(job, line_no, day):
        return make_log_line(
            job, line_no, "text", path=f"w/t/2025-02-0{day}T00:00:00+00:00/1.log"
        )

    append_to_tables(
        tables,
        task_logs=[
            make_line(1, 1, day=1),
            make_line(2, 1, day=2),
            make_log_line(3, 1, "lost", path="odd.log"),
        ]
        * 2,
    )
    logs.task_log_filing(spark, tables, out, run_day=date(2025, 2, 2))
    files_before = list_data_files(f"{out}/lines/run_day=2025-02-01")
    append_to_tables(
        tables,
        task_logs=[
            make_line(1, 2, day=1),
            make_line(4, 1, day=2),
            make_log_line(5, 1, "new", feb(3), path=""),
        ],
    )
    result = logs.task_log_filing(spark, tables, out, run_day=date(2025, 2, 2))

    assert collect_rows(result, "run_ts", "n_lines", "n_jobs") == [
        (feb(1), 1, 1),
        (feb(2), 2, 2),
    ]
    assert list_data_files(f"{out}/lines/run_day=2025-02-01") == files_before
    assert read_parquet_rows(spark, f"{out}/quarantine", "log_path", "line_text") == [
        ("", "new"),
        ("odd.log", "lost"),
    ]
    attempt_log_df = logs.read_attempt_log(
        spark, out, workflow_name="w", task_name="t", run_ts=feb(2), attempt=1
    )
    assert collect_rows(attempt_log_df, "job_id") == [(2,), (4,)]


def test_redaction_handles_nulls_and_duplicates_without_staging_text(
    spark, tables, out, shared
):
    # These passwords are synthetic test values.
    passwords = [
        (1, "ab"),
        (1, "ab"),
        (1, "cd"),
        (1, ""),
        (1, None),
        (None, "ab"),
        (3, "x"),
    ]
    lines = [
        make_log_line(1, n, text)
        for n, text in [(1, "x ab"), (1, "x cd"), (2, None), (3, "")]
    ]
    lines += [
        make_log_line(2, 1, "ab", env_id=2),
        make_log_line(3, 1, "ab", env_id=None),
        make_log_line(None, None, "abcd"),
    ]
    connections = [
        {"env_id": env_id, "conn_password": password} for env_id, password in passwords
    ]
    append_to_tables(tables, task_logs=lines * 2, saved_connections=connections)
    assert collect_rows(logs.log_password_redaction(spark, tables, out)) == [
        (None, None, "******", 2),
        (1, 1, "x ***", 1),
        (1, 1, "x ***", 1),
        (1, 2, None, 0),
        (1, 3, "", 0),
        (2, 1, "ab", 0),
        (3, 1, "ab", 0),
    ]
    for staging_path in shared.glob("*"):
        assert {dtype for _, dtype in spark.read.parquet(str(staging_path)).dtypes} == {
            "bigint"
        }


def test_archive_export_rerun_overwrites_only_target_day(spark, tables, out):
    append_to_tables(
        tables,
        task_logs=[
            make_log_line(1, 1, "a"),
            make_log_line(10, 2, "c"),
            make_log_line(10, 1, None, feb(2)),
        ],
    )
    logs.log_archive_export(spark, tables, out)
    mtime_before = (
        Path(get_current_archive_dir(spark, out, date(2025, 2, 1)), "1.zip")
        .stat()
        .st_mtime_ns
    )
    append_to_tables(
        tables,
        task_logs=[
            make_log_line(1, 2, "not yet exported"),
            make_log_line(9, 1, "b", feb(2)),
        ],
    )
    result = logs.log_archive_export(spark, tables, out, day=date(2025, 2, 2))

    assert collect_rows(result, "job_id", "member_no", "n_bytes") == [
        (1, 1, 2),
        (9, 1, 2),
        (10, 2, 3),
    ]
    assert (
        Path(get_current_archive_dir(spark, out, date(2025, 2, 1)), "1.zip")
        .stat()
        .st_mtime_ns
        == mtime_before
    )
    with zipfile.ZipFile(
        f"{get_current_archive_dir(spark, out, date(2025, 2, 2))}/1.zip"
    ) as archive:
        assert [(name, archive.read(name)) for name in archive.namelist()] == [
            ("9.log", b"b\n"),
            ("10.log", b"\nc\n"),
        ]


def test_log_spanning_midnight_is_listed_once_and_leaves_no_stale_zip(
    spark, tables, out
):
    append_to_tables(tables, task_logs=[make_log_line(1, 1, "a")])
    logs.log_archive_export(spark, tables, out)
    append_to_tables(tables, task_logs=[make_log_line(1, 2, "b", feb(2))])
    for day in (2, 1):
        result = logs.log_archive_export(spark, tables, out, day=date(2025, 2, day))
        assert collect_rows(result, "job_id", "archive_day", "n_bytes") == [
            (1, date(2025, 2, 2), 4)
        ]
    zips_per_day = [
        list(
            Path(get_current_archive_dir(spark, out, date(2025, 2, day))).glob("*.zip")
        )
        for day in (1, 2)
    ]
    assert list(map(len, zips_per_day)) == [0, 1]


@pytest.mark.parametrize("small_blocks", [0, 100])
def test_archives_of_any_size_preserve_null_empty_and_conflicting_lines(
    spark, tables, monkeypatch, small_blocks
):
    monkeypatch.setattr(
        "tallyard.plans.logs.storage._SMALL_ARCHIVE_BLOCKS", small_blocks, raising=False
    )
    lines = [
        *[make_log_line(-1, n, text) for n, text in enumerate([None, ""])],
        *[make_log_line(1 << 40, 1, text) for text in "ba"],
        make_log_line(7, 1, "late", feb(2)),
        make_log_line(7, 5000, "early"),
        make_log_line(7, 1, "elsewhere", env_id=2),
    ]
    append_to_tables(tables, task_logs=lines * 2)
    assert collect_rows(logs.log_archive_export(spark, tables)) == [
        (1, -1, date(2025, 2, 1), 1, 2, sha256(b"\n\n")),
        (1, 7, date(2025, 2, 2), 1, 11, sha256(b"late\nearly\n")),
        (1, 1 << 40, date(2025, 2, 1), 2, 4, sha256(b"a\nb\n")),
        (2, 7, date(2025, 2, 1), 1, 10, sha256(b"elsewhere\n")),
    ]


def test_console_parser_strips_ansi_codes_once_and_handles_both_layouts(spark, tables):
    ansi_line = (
        "[\x1b[34m2025-02-01 00:00:00,000\x1b[0m] {a.py:4} \x1b[1;31mERROR - x\r"
    )
    cases = {
        ansi_line: (True, "full", "a.py", 4, "ERROR", "x\r"),
        "2025-02-01 00:00:00,000 INFO - {a:1} $1 - ": (
            False,
            "simple",
            None,
            None,
            "INFO",
            "{a:1} $1 - ",
        ),
        "2025-02-30 00:00:00,000 INFO - never": (
            False,
            "other",
            None,
            None,
            None,
            None,
        ),
        None: (False, "other", None, None, None, None),
        "\x1b[\x1b[mm": (True, "other", None, None, None, None),
    }
    append_to_tables(
        tables,
        task_logs=[make_log_line(1, n, text) for n, text in enumerate(cases)] * 2,
    )
    actual = collect_rows(
        logs.console_log_lines(spark, tables).drop("job_id", "logged_at")
    )
    assert [row[1:-1] for row in actual] == list(cases.values())
    assert [row[-1] for row in actual[3:]] == [None, "\x1b[m"]


def test_delivery_audit_detects_gaps_within_and_between_blocks(spark, tables):
    line_numbers_by_job = {1: [1, 2], 2: [0, 3, 4, 6, 1023, 1024, 3000], 9: [1]}
    append_to_tables(
        tables,
        task_runs=[
            *[
                make_attempt(job, started_at=feb(1), ended_at=feb(1, second=2))
                for job in (1, 2, 3)
            ],
            make_attempt(4),
        ],
        task_logs=[
            make_log_line(job, n, None, feb(1, second=0.5))
            for job, line_numbers in line_numbers_by_job.items()
            for n in line_numbers
        ]
        * 2,
    )
    assert collect_rows(logs.log_delivery_audit(spark, tables)) == [
        (1, 2, 0, 0, None, -1.5, "ok"),
        (2, 7, 2994, 4, 1, -1.5, "gaps"),
        (3, 0, 0, 0, None, None, "no_log"),
        (9, 1, 0, 0, None, None, "no_attempt"),
    ]


def test_search_export_adds_end_markers_to_finished_logs_and_is_idempotent(
    spark, tables, out
):
    append_to_tables(
        tables,
        workflows=[{"workflow_id": 1, "workflow_name": "É w"}],
        task_runs=[
            make_attempt(1, run_ts=feb(1, second=1.9)),
            make_attempt(2, run_state="running"),
            make_attempt(3, workflow_id=7),
        ],
        task_logs=[
            make_log_line(1, 5, '"\0'),
            make_log_line(2, 1, "end_of_log"),
            make_log_line(3, 1, "lost"),
        ]
        * 2,
    )
    logs.log_search_export(spark, tables, out)
    assert collect_rows(logs.log_search_export(spark, tables, out)) == [
        (1, 5, "É w-load-2025-02-01T00:00:01+00:00-1", '"\0', False),
        (1, 6, "É w-load-2025-02-01T00:00:01+00:00-1", "end_of_log", True),
        (2, 1, "É w-load-2025-02-01T00:00:00+00:00-1", "end_of_log", False),
    ]
    assert [
        json.loads(line)["offset"] for line in read_text_lines(f"{out}/documents")
    ] == [5, 6, 1]
    assert read_parquet_rows(spark, f"{out}/quarantine", "line_text") == [("lost",)]


def test_search_export_handles_null_and_duplicate_keys_and_quarantines_full_rows(
    spark, tables, out
):
    unmatched_lines = [
        make_log_line(None, 1, "no job"),
        make_log_line(9, 1, None, feb(3), env_id=4, path="odd.log"),
    ]
    append_to_tables(
        tables,
        workflows=[{"workflow_id": 1, "workflow_name": "w"}],
        task_runs=[
            make_attempt(1),
            make_attempt(1),
            make_attempt(2, run_state="failed"),
            make_attempt(3),
            make_attempt(4, run_state=None),
        ],
        task_logs=[
            make_log_line(1, 2**31 - 1, None),
            make_log_line(3, None, "no number"),
            make_log_line(4, 1, ""),
            *unmatched_lines,
        ]
        * 2,
    )
    assert collect_rows(
        logs.log_search_export(spark, tables, out), "job_id", "log_offset", "message"
    ) == [
        (1, 2**31 - 1, ""),
        (1, 2**31, "end_of_log"),
        (1, 2**31, "end_of_log"),
        (2, 1, "end_of_log"),
        (3, None, "no number"),
        (3, 1, "end_of_log"),
        (4, 1, ""),
    ]
    assert read_parquet_rows(spark, f"{out}/quarantine") == unmatched_lines


def assert_frequent(result, exact_counts):
    total = exact_counts.total()
    assert {message for message, _, _ in result} >= {
        message for message, n in exact_counts.items() if n >= 0.005 * total
    }
    for message, estimate, n_records in result:
        assert n_records == total
        assert exact_counts[message] >= 0.004 * total
        assert abs(estimate - exact_counts[message]) <= 0.001 * total


def test_frequent_messages_meet_error_bounds_on_sample_logs(spark, sample_tables):
    messages = sql_rows(
        f"{sql.PARSED_LINES} SELECT message FROM parsed WHERE layout != 'raw'",
        sample_tables,
    )
    assert_frequent(
        collect_rows(logs.approx_frequent_messages(spark, sample_tables)),
        Counter(text for (text,) in messages),
    )


def test_frequent_messages_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tables, many_tasks
):
    messages = (
        [""] * 1000 + ["just too rare"] * 799 + [f"rare {n}" for n in range(198_201)]
    )
    append_to_tables(
        tables,
        task_logs=[
            make_log_line(n, 1, format_log_record(message))
            for n, message in enumerate(messages)
        ],
    )
    assert_frequent(
        collect_rows(logs.approx_frequent_messages(spark, tables)), Counter(messages)
    )


def test_template_mining_recovers_source_templates(spark, tables, out):
    rng = random.Random(6)
    slot_factories = {
        "read <*> rows from <*>": lambda: [
            str(rng.randrange(999)),
            rng.choice(TABLE_NAMES),
        ],
        "copy <*> into <*> as utf8": lambda: rng.choices(TABLE_NAMES, k=2),
        "ended in success": list,
        "ended in failure": list,
        "tables left: <*>": lambda: [
            " ".join(rng.choices(TABLE_NAMES, k=rng.randrange(8, 30)))
        ],
    }
    line_counts = dict.fromkeys(slot_factories, 200) | {"tables left: <*>": 15}
    expected = [
        (template, factory())
        for template, factory in slot_factories.items()
        for _ in range(line_counts[template])
    ]
    expected += [
        ("something new altogether", []),
        ("a fire in the basement", []),
        ("", []),
    ]
    messages = [
        template.replace("<*>", "{}").format(*values) for template, values in expected
    ]
    append_to_tables(
        tables,
        task_logs=[
            make_log_line(1, n, format_log_record(text) if n % 2 else text or None)
            for n, text in enumerate(messages)
        ],
    )
    actual = collect_rows(
        logs.log_template_mining(spark, tables, out),
        "line_no",
        "template",
        "slot_values",
    )
    assert [row[1:] for row in actual] == expected
    assert dict(
        read_parquet_rows(spark, f"{out}/templates", "template", "n_lines")
    ) == Counter(row[0] for row in expected)


def test_template_mining_builds_contexts_for_long_lines_only_when_similar(
    spark, tables, monkeypatch
):
    rng = random.Random(7)
    dissimilar_messages = [" ".join(rng.choices(TABLE_NAMES, k=301)) for _ in range(20)]
    token_lists = [rng.choices(TABLE_NAMES, k=300) for _ in range(4)]
    source_templates = [
        " ".join([*tokens[:pos], "<*>", *tokens[pos:]])
        for tokens, pos in zip(token_lists, (0, 149, 150, 300))
    ]
    messages = dissimilar_messages + [
        template.replace("<*>", name)
        for template in source_templates
        for name in TABLE_NAMES
    ]
    append_to_tables(
        tables, task_logs=[make_log_line(1, n, text) for n, text in enumerate(messages)]
    )
    original_contexts = templates._contexts
    input_counts = []
    monkeypatch.setattr(
        templates,
        "_contexts",
        lambda shapes_df: input_counts.append(shapes_df.count())
        or original_contexts(shapes_df),
    )
    actual = collect_rows(
        logs.log_template_mining(spark, tables), "line_no", "template"
    )
    assert [template for _, template in actual] == dissimilar_messages + [
        template for template in source_templates for _ in TABLE_NAMES
    ]
    assert max(input_counts) == len(messages) - len(dissimilar_messages)


def test_injected_anomalies_rank_first_within_work_kind(spark, tables, out):
    normal_logs = {
        "load": ["begins", "wrote 5 rows", "ends well"],
        "ping": ["begins", "no answer"],
    }
    jobs = [(kind, normal_logs[kind]) for kind in normal_logs for _ in range(40)]
    anomalous_logs = [
        normal_logs["load"] + ["no answer"],
        normal_logs["load"][:2],
        normal_logs["load"] + ["wrote 7 rows"] * 30,
    ]
    jobs += [("load", log) for log in anomalous_logs]
    append_to_tables(
        tables,
        task_runs=[
            make_attempt(job, f"{kind}_{job}") for job, (kind, _) in enumerate(jobs)
        ],
        task_logs=[
            make_log_line(job, n, format_log_record(text))
            for job, (_, log) in enumerate(jobs)
            for n, text in enumerate(log)
        ],
    )
    scores_df = logs.log_anomaly_scores(spark, tables).filter("work_kind = 'load'")
    ranked = collect_rows(scores_df, "anomaly_rank", "job_id", "oddest_template")
    assert [rank for rank, _, _ in ranked] == list(range(1, 44))
    assert {job for _, job, _ in ranked[:3]} == {80, 81, 82}
    assert (80, "no answer") in [row[1:] for row in ranked]

    logs.log_template_mining(spark, tables, out)
    saved_template_scores_df = logs.log_anomaly_scores(
        spark, tables, templates_dir=out
    ).filter("work_kind = 'load'")
    assert collect_rows(saved_template_scores_df) == collect_rows(scores_df)
