"""Tests for physical plan properties that cannot be verified from query results alone."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count_distinct, spark_partition_id

from tallyard.operators.days import filter_dates
from tallyard.operators.recency import keep_latest
from tallyard.plans import environments, logs, orders, runs
from tallyard.plans.logs.storage import (
    write_partitioned_logs,
    read_stored_lines,
    get_rotated_lines,
)
from tallyard.plans.orders.reports import payload_reports
from tallyard.sources import zips
from tallyard.sources.tables import read_table
from tests.support import (
    make_attempt,
    list_data_files,
    append_to_tables,
    feb,
    make_log_line,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def test_payload_reports_require_no_shuffle(spark, sample_tables):
    assert "Exchange" not in get_executed_plan(
        payload_reports(read_table(spark, sample_tables, "order_payloads"))
    )


@pytest.mark.parametrize(
    "job",
    [
        orders.order_lines,
        orders.order_total_trends,
        logs.parsed_log_lines,
        logs.error_signatures,
    ],
)
def test_text_is_parsed_once_without_python_udfs(spark, sample_tables, job):
    result = job(spark, sample_tables)
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("UTF-16BE") == 1
    )
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_multiline_log_records_scans_source_once(spark, sample_tables):
    entries_df = logs.multiline_log_records(spark, sample_tables)
    entries_df.collect()
    assert (
        get_executed_plan(entries_df).partition("Initial Plan")[0].count("FileScan")
        == 1
    )


def test_partitioned_log_write_shuffles_once(spark, sample_tables, out, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, *_: plans.append(get_executed_plan(writer._df)),
    )
    for run_day in (None, date(2025, 2, 1)):
        write_partitioned_logs(
            read_table(spark, sample_tables, "task_logs"), out, run_day
        )
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_rotation_shuffles_text_once(spark, sample_tables, capsys):
    get_rotated_lines(
        read_table(spark, sample_tables, "task_logs"), [10_000], 3
    ).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("line_text" in columns for columns in shuffle_inputs) == 1


def test_redaction_shuffles_text_only_to_deduplicate_and_repartition(
    spark, sample_tables, monkeypatch, capsys
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    logs.log_password_redaction(spark, sample_tables)
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert sum("line_text" in columns for columns in shuffle_inputs) == 2


def test_only_large_archives_are_shuffled_after_layout(spark, tables, monkeypatch):
    single_block_lines = [make_log_line(1, n, "text", env_id=1) for n in range(9)]
    multi_job_lines = [
        make_log_line(job << 20, 1, "text", env_id=2) for job in (1, 2, 3)
    ]
    multi_block_lines = [make_log_line(2, n << 10, "text", env_id=3) for n in range(3)]
    append_to_tables(
        tables, task_logs=single_block_lines + multi_job_lines + multi_block_lines
    )
    original_map_rows, input_dfs = zips.map_rows, []
    monkeypatch.setattr(
        zips,
        "map_rows",
        lambda df, *args: input_dfs.append(df) or original_map_rows(df, *args),
    )
    monkeypatch.setattr(
        "tallyard.plans.logs.storage._SMALL_ARCHIVE_BLOCKS", 2, raising=False
    )
    assert logs.log_archive_export(spark, tables).count() == 5
    (blocks_df,) = [df for df in input_dfs if "data" in df.columns]
    run_counts_df = (
        blocks_df.filter("data IS NOT NULL")
        .groupBy("archive")
        .agg(count_distinct("run"))
    )
    assert collect_rows(run_counts_df) == [
        ("2025-02-01/2.zip", 3),
        ("2025-02-01/3.zip", 1),
    ]


def test_archive_catalog_write_and_member_reads_share_a_stage(
    spark, tables, out, monkeypatch
):
    append_to_tables(
        tables,
        task_logs=[
            make_log_line(job, 1, None, feb(1 + job % 6), env_id=job % 7)
            for job in range(200)
        ],
    )
    original_parquet = DataFrameWriter.parquet
    plans = {}

    def capture_plan_and_write(writer, path, *options):
        plans[path] = get_executed_plan(writer._df)
        original_parquet(writer, path, *options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert logs.log_archive_export(spark, tables, out).count() == 200
    assert [
        plans[f"{out}/catalog"].count(operator) for operator in ("Exchange", "Sort")
    ] == [1, 1]
    assert len(list_data_files(f"{out}/catalog")) < 6 + int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_search_export_reuses_cached_logs_for_documents_and_end_markers(
    spark, tables, monkeypatch
):
    workflows = [{"workflow_id": 1, "workflow_name": "w"}]
    append_to_tables(
        tables,
        workflows=workflows,
        task_runs=[make_attempt(1)],
        task_logs=[make_log_line(1, 1, "text")],
    )
    original_json, sources = DataFrameWriter.json, []

    def capture_sources_and_write(writer, path):
        leaves = writer._df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sources.extend(leaves.apply(n).simpleString(100) for n in range(leaves.size()))
        original_json(writer, path)

    monkeypatch.setattr(DataFrameWriter, "json", capture_sources_and_write)
    assert logs.log_search_export(spark, tables).count() == 2
    assert {source.split()[0] for source in sources if "line_no" in source} == {
        "InMemoryRelation"
    }


@pytest.fixture
def many_tasks_of_logs(tables, monkeypatch):
    """Return tables with 6,000 synthetic log lines, lowering the task size so they span about 50 tasks."""
    monkeypatch.setattr("tallyard.operators.skew._TASK_BYTES", 25_000, raising=False)
    append_to_tables(
        tables,
        task_logs=[
            make_log_line(job, n, "x" * 100, env_id=job)
            for job in range(2000)
            for n in range(3)
        ],
    )
    return tables


def test_rotation_parallelism_scales_with_input_size(spark, many_tasks_of_logs):
    retained_df = get_rotated_lines(
        read_table(spark, many_tasks_of_logs, "task_logs"), [10_000], 3
    )
    rows_per_partition = [
        n for _, n in collect_rows(retained_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_partition) == 6000 and max(rows_per_partition) < 300


@pytest.mark.parametrize("run_day", [None, date(2025, 2, 1)])
def test_partitioned_log_write_parallelism_scales_with_input_size(
    spark, many_tasks_of_logs, out, run_day
):
    write_partitioned_logs(
        read_table(spark, many_tasks_of_logs, "task_logs"), out, run_day
    )
    rows_per_file = [
        n
        for _, n in collect_rows(
            read_stored_lines(spark, out).groupBy("_metadata.file_path").count()
        )
    ]
    assert sum(rows_per_file) == 6000 and max(rows_per_file) < 300


def test_date_filters_are_pushed_down_as_ranges(spark, sample_tables):
    days = [date(2025, 2, day) for day in (1, 2, 5)]
    plan = get_executed_plan(
        filter_dates(
            read_table(spark, sample_tables, "order_payloads"), "event_ts", days
        )
    )
    assert re.findall(r"\(event_ts,2025-02-0(.)T", plan) == ["1", "3", "5", "6"]


def test_lookback_filter_is_pushed_down(spark, sample_tables):
    plan = get_executed_plan(orders.payload_lookback(spark, sample_tables))
    assert (
        "GreaterThanOrEqual(event_ts,2025-02-27T00:00), LessThan(event_ts,2025-03-01T00:00)"
        in plan
    )


@pytest.mark.parametrize(
    ("job", "unused"),
    [
        (runs.missing_runs, "upstream"),
        (logs.failure_causes, "log_path"),
        (environments.connection_endpoints, "conn_password"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_tables, job, unused):
    assert unused not in get_executed_plan(job(spark, sample_tables))


def test_keep_latest_applies_partial_group_limit_before_shuffle(spark, sample_tables):
    plan = get_executed_plan(
        keep_latest(
            read_table(spark, sample_tables, "task_runs"), ["workflow_id"], ["job_id"]
        )
    )
    assert "30, Partial" in plan.partition("Exchange")[2]
