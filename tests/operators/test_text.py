"""Tests for the text operators. All credentials and malformed log lines are synthetic."""

import json
import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallyard.functions.packages import (
    extract_reported_version,
    extract_dependency_names,
)
from tallyard.operators.logs import parse_log_paths, parse_logs
from tallyard.operators.outputs import decode_outputs, encode_outputs, select_outputs
from tallyard.operators.text import check_markers, drop_lines, parse_endpoints
from tests.support import assert_same_rows, make_df, collect_rows

TIMESTAMP_TEXT = "2024-02-29 23:59:58,007"
TIMESTAMP = datetime(2024, 2, 29, 23, 59, 58, 7000)


def make_text_df(spark, values):
    return make_df(spark, "text STRING", [(value,) for value in values]).repartition(2)


def json_record(**overrides):
    fields = {
        "asctime": TIMESTAMP_TEXT,
        "filename": "a.py",
        "lineno": 3,
        "levelname": "INFO",
        "message": "m",
    }
    return json.dumps(fields | overrides)


def test_drop_lines_splits_only_on_line_feeds(spark):
    cases = {
        None: (None, None, None),
        "": ("", 0, 0),
        "\n": ("\n", 1, 0),
        "#a": ("", 0, 1),
        "a\n\n#b\na\r#c": ("a\n\na\r#c\n", 3, 1),
    }
    result = drop_lines(
        make_text_df(spark, cases).withColumn("kept", col("text")), "kept", "^#"
    )
    assert_same_rows(result, [(text, *expected) for text, expected in cases.items()])


def test_check_markers_matches_literals_in_binary_data(spark):
    files_df = make_df(
        spark,
        "n INT, body BINARY",
        [(1, b"\xffa.b"), (2, b"Z a.b"), (3, b"z axb"), (4, None)],
    )
    for mode, expected in (
        ("any", [True, True, False, None]),
        ("all", [False, True, False, None]),
    ):
        assert [
            flag
            for _, flag in collect_rows(
                check_markers(files_df, "body", ["a.b", "Z"], mode), "n", "has_marker"
            )
        ] == expected
    with pytest.raises(ValueError, match="mode"):
        check_markers(files_df, "body", ["a"], "some")


def test_parse_endpoints_splits_by_delimiter_position(spark):
    cases = {
        "db+x://me:p@ss@my_host:5432/name": ("my_host:5432", "my_host", 5432),
        "host:007:9": ("host:007:9", "host", 7),
        "db://host": ("host", "host", None),
        "db://host:123456": ("host:123456", "host", None),
        "db://host:80\n": ("host:80\n", "host", None),
        "db://[::1]:80/": ("[::1]:80", "[", None),
        "one/slash": ("", "", None),
        None: (None, None, None),
    }
    assert_same_rows(
        parse_endpoints(make_text_df(spark, cases), "text"),
        [(uri, *parts) for uri, parts in cases.items()],
    )


def test_extracts_version_and_dependencies_from_package_reports(spark):
    cases = {
        "Version: v1.2\nRequires: A_b.-c ,, d\r\nRequires: e": ("1.2", ["a-b-c", "d"]),
        "Version: 1.2 \r\n2 Versions\nVersion: none\n Requires: x": (
            "1.2 \r\n2 Versions",
            [],
        ),
        "version: 1": (None, []),
        None: (None, None),
    }
    result = make_text_df(spark, cases).select(
        "text",
        extract_reported_version(col("text")),
        extract_dependency_names(col("text")),
    )
    assert_same_rows(result, [(text, *expected) for text, expected in cases.items()])


def test_parse_logs_handles_text_and_json_layouts(spark):
    cases = {
        f"[{TIMESTAMP_TEXT}] {{a.py:3}} INFO - m": ("text", "a.py", 3, "INFO", "m"),
        f"[{TIMESTAMP_TEXT}] {{{{é - b.py:007}}}} X - ": (
            "text",
            "é - b.py",
            7,
            "X",
            "",
        ),
        f"[{TIMESTAMP_TEXT}] {{a:1}} INFO -  {{📦:2}} ERROR - x\r": (
            "text",
            "a",
            1,
            "INFO",
            " {📦:2} ERROR - x\r",
        ),
        json_record(): ("json", "a.py", 3, "INFO", "m"),
        json_record(message="$1 } x"): ("json", "a.py", 3, "INFO", "$1 } x"),
        json_record(message='"é"\n', more={"lineno": []}): (
            "json",
            "a.py",
            3,
            "INFO",
            '"é"\n',
        ),
        ' {"lineno": "x",' + json_record()[1:]: ("json", "a.py", 3, "INFO", "m"),
    }
    parsed_df = parse_logs(make_text_df(spark, cases), "text")
    result = parsed_df.select(
        "text", "logged_at", "layout", "filename", "lineno", "log_level", "message"
    )
    assert_same_rows(
        result, [(line, TIMESTAMP, *fields) for line, fields in cases.items()]
    )


def test_parse_logs_marks_malformed_lines_as_raw(spark):
    lines = [
        None,
        "",
        f" [{TIMESTAMP_TEXT}] {{a.py:3}} INFO - m",
        f"[{TIMESTAMP_TEXT}] {{{{a.py:3}} INFO - m",
        f"[{TIMESTAMP_TEXT}] {{a.py:3}}}} INFO - m",
        f"[{TIMESTAMP_TEXT}] {{:3}} INFO - m",
        f"[{TIMESTAMP_TEXT}] {{a.py:1234567890}} INFO - m",
        f"[{TIMESTAMP_TEXT}] {{a.py:3}} Info - m",
        f"[{TIMESTAMP_TEXT}] {{a.py:3}} INFO -",
        "[2025-02-29 00:00:00,000] {a.py:3} INFO - m",
        "[2025-02-01 24:00:00,000] {a.py:3} INFO - m",
        json_record() + " x",
        json_record()[:-1],
        json_record(asctime="2025-02-30 00:00:00,000"),
        json_record(filename="a:b"),
        json_record(lineno="3"),
        json_record(lineno=3.0),
        json_record(lineno=-3),
        json_record(levelname="INFO - x"),
        json_record(message=None),
        json_record(message=5),
        json_record(more=math.nan),
    ]
    parsed_df = parse_logs(make_text_df(spark, lines), "text")
    result = parsed_df.select(
        "text", "layout", "logged_at", "filename", "lineno", "log_level", "message"
    )
    assert_same_rows(
        result, [(line, "raw", None, None, None, None, None) for line in lines]
    )


def test_parse_log_paths_returns_all_nulls_for_malformed_paths(spark):
    valid_path = "Wé/t.log/2024-02-29T01:02:03+00:00/012.log"
    malformed_paths = [
        f"old/{valid_path}",
        f"{valid_path}.tmp",
        f"{valid_path}\n",
        valid_path[2:],
        valid_path.replace("2024", "2025"),
        "x.log",
    ]
    parsed_df = parse_log_paths(
        make_text_df(spark, [valid_path, *malformed_paths]), "text"
    )
    assert_same_rows(
        parsed_df.select("text", "workflow_name", "task_name", "run_ts", "attempt"),
        [(valid_path, "Wé", "t.log", datetime(2024, 2, 29, 1, 2, 3), 12)]
        + [(path, *[None] * 4) for path in malformed_paths],
    )


def test_outputs_are_selected_by_name(spark):
    df = spark.sql(
        "SELECT named_struct('a', 1, 'b', 2) AS record, map('a', 3) AS mapping"
    )
    assert collect_rows(select_outputs(df.drop("mapping"), "record", ["b"])) == [(2,)]
    assert collect_rows(select_outputs(df.drop("record"), "mapping", ["a"])) == [(3,)]
    with pytest.raises(ValueError, match="no output named 'c'"):
        select_outputs(df, "record", ["c"])
    with pytest.raises(PySparkException, match="no output named 'c'"):
        select_outputs(df, "mapping", ["c"]).collect()


def test_outputs_round_trip_through_strict_json(spark):
    schema = "n BIGINT, score DOUBLE, notes ARRAY<STRING>"
    data = [
        (2**63 - 1, math.nan, ['"\n\\é', None, ""]),
        (None, None, None),
        (0, -math.inf, []),
        (1, 5e-324, None),
    ]
    encoded_df = encode_outputs(make_df(spark, schema, data), ["n", "score", "notes"])
    for (text,) in collect_rows(encoded_df):
        assert "\n" not in text
        assert list(json.loads(text, parse_constant=pytest.fail)) == [
            "n",
            "score",
            "notes",
        ]
    assert_same_rows(
        decode_outputs(encoded_df.repartition(2), "outputs_json", schema).drop(
            "outputs_json"
        ),
        data,
    )
