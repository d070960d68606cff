"""Task dependency analysis: cycle detection, failure root causes and critical paths."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
)

from tallyard.operators.rows import Record
from tallyard.operators.skew import lookup
from tallyard.operators.steps import apply_rows
from tallyard.plans.runs.attempts import (
    RUN_KEY,
    TASK_KEY,
    busy_micros,
    get_final_attempts,
)
from tallyard.plans.runs.task_graph import (
    check_definition,
    in_running_order,
    trace_blocked,
)
from tallyard.sources.folders import stage
from tallyard.sources.tables import read_table

# Each task's end time is its duration plus the latest upstream end time. Tasks must be in topological order.
_END_TIMES = """aggregate(
    arrays_zip(upstream, durations),
    CAST(array() AS ARRAY<BIGINT>),
    (ends, task) -> concat(
        ends, array(task.durations + coalesce(array_max(transform(task.upstream, place -> ends[place])), 0))
    )
)"""


def _read_workflow_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workflows").select("workflow_id", "tasks")


def _traverse_distinct_graphs(
    graphs: DataFrame, traverse: Callable[[Record], Iterable[Record]], schema: str
) -> DataFrame:
    """Replace `tasks` with the rows from `traverse`. Few graphs are distinct, so deduplicating limits Python overhead."""
    graphs = graphs.withColumn("graph", unhex(sha2(to_json(sort_array("tasks")), 256)))
    results = apply_rows(
        graphs.select("graph", "tasks").dropDuplicates(["graph"]),
        traverse,
        f"graph BINARY, {schema}",
    )
    return graphs.drop("tasks").join(results, "graph").drop("graph")


def task_graph_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every workflow for cycles and return each task's stage and downstream task count.

    A task in or downstream of a cycle can never start and has no stage.
    """
    edges = expr("transform(tasks, task -> struct(task.task_name, task.upstream))")
    schema = "task_name STRING, on_cycle BOOLEAN, stage INT, n_downstream BIGINT"
    return _traverse_distinct_graphs(
        _read_workflow_definitions(spark, tables_dir).withColumn("tasks", edges),
        check_definition,
        schema,
    )


def blocked_task_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace each 'upstream_failed' task back through other blocked tasks to the failures that caused it.

    Returns the number of root causes, the nearest one and its distance. A run's defined tasks are grouped into one
    row, bounded in size by the workflow definition. Undefined tasks have no edges and are processed individually.
    """
    task_definitions = (
        _read_workflow_definitions(spark, tables_dir)
        .selectExpr("workflow_id", "inline(tasks)")
        .groupBy(*TASK_KEY)
        .agg(flatten(collect_list("upstream")).alias("upstream"))
    )
    is_failed = expr(
        "CASE run_state WHEN 'failed' THEN true WHEN 'upstream_failed' THEN false END"
    )
    final_attempts = get_final_attempts(
        read_table(spark, tables_dir, "task_runs"), is_failed=is_failed
    )
    blocked_runs = (
        lookup(
            final_attempts.filter("is_failed IS NOT NULL"), task_definitions, TASK_KEY
        )
        .groupBy(*RUN_KEY, expr("CASE WHEN upstream IS NULL THEN task_name END"))
        .agg(collect_list(struct("task_name", "upstream", "is_failed")).alias("tasks"))
        .filter("array_contains(tasks.is_failed, false)")
        .select(*RUN_KEY, "tasks")
    )
    schema = "task_name STRING, n_causes BIGINT, nearest_cause STRING, distance INT"
    return _traverse_distinct_graphs(stage(blocked_runs), trace_blocked, schema)


def run_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each run's critical path length, which is its minimum duration with unlimited workers.

    Each workflow is topologically sorted once. A run then holds only one duration per defined task,
    and end times are accumulated in that order. Workflows with a cycle or without tasks are excluded.
    """
    schema = "workflow_id BIGINT, names ARRAY<STRING>, upstream ARRAY<ARRAY<INT>>"
    sorted_graphs = stage(
        apply_rows(
            _read_workflow_definitions(spark, tables_dir), in_running_order, schema
        )
    )
    task_positions = sorted_graphs.selectExpr(
        "workflow_id", "posexplode(names) AS (place, task_name)"
    )
    return (
        get_final_attempts(
            read_table(spark, tables_dir, "task_runs"), micros=busy_micros()
        )
        .join(task_positions, TASK_KEY, "left")
        .groupBy(*RUN_KEY)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(place, micros)) FILTER (WHERE place IS NOT NULL)) AS taken"
            )
        )
        .join(sorted_graphs, "workflow_id")
        .withColumn(
            "durations",
            expr("transform(names, (name, place) -> coalesce(taken[place], 0))"),
        )
        .withColumn("ends", expr(_END_TIMES))
        .withColumn(
            "last",
            expr(
                "array_min(zip_with(ends, names, (micros, name) -> struct(-micros AS lead, name)))"
            ),
        )
        .selectExpr(
            *RUN_KEY,
            "aggregate(durations, 0L, (total, micros) -> total + micros) / 1e6 AS work_seconds",
            "-last.lead / 1e6 AS critical_seconds",
            "last.name AS last_task",
        )
    )
