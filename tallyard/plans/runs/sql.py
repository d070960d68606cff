"""DuckDB SQL equivalents of the run jobs, querying views named after the input tables."""

_AS_OF = "TIMESTAMP '2025-03-01 00:10:00'"

_GRAPHS = """
WITH RECURSIVE entries AS (
    SELECT workflow_id, task.task_name, task.upstream FROM workflows, unnest(tasks) AS t(task)
    WHERE task.task_name IS NOT NULL
), nodes AS (
    SELECT DISTINCT workflow_id, task_name FROM entries
), edges AS (
    SELECT DISTINCT e.workflow_id, before, e.task_name AS after
    FROM entries e, unnest(upstream) AS u(before), nodes n
    WHERE n.workflow_id = e.workflow_id AND n.task_name = before
), reach AS (
    FROM edges
    UNION
    SELECT r.workflow_id, r.before, e.after
    FROM reach r JOIN edges e ON e.workflow_id = r.workflow_id AND e.before = r.after
), finals AS (
    FROM task_runs QUALIFY job_id = max(job_id) OVER (PARTITION BY workflow_id, run_ts, task_name)
)
"""

MISSING_RUNS_SQL = """
SELECT workflow_id, run_ts::DATE AS run_date,
       coalesce(NOT is_paused, false) AND (coalesce(catchup, false) OR run_date = DATE '2025-02-28') AS is_due
FROM (SELECT *, unnest(generate_series(start_date, DATE '2025-02-28', INTERVAL 1 DAY)) AS run_ts FROM workflows)
ANTI JOIN task_runs USING (workflow_id, run_ts)
"""

STALE_TASK_JOBS_SQL = f"""
SELECT job_id, max(beat_at) AS last_seen, date_diff('microsecond', last_seen, {_AS_OF}) / 1e6 AS silent_seconds
FROM heartbeats WHERE job_kind = 'task' AND beat_at <= {_AS_OF}
GROUP BY job_id HAVING silent_seconds > 300 AND count(*) FILTER (job_state IN ('success', 'failed')) = 0
"""

SCHEDULER_HEALTH_SQL = f"""
SELECT e.env_id, max(beat_at) AS last_seen,
       CASE WHEN last_seen IS NULL THEN 'never_seen'
            WHEN last_seen < {_AS_OF} - INTERVAL 30 SECOND THEN 'unhealthy'
            ELSE 'healthy' END AS status
FROM environments e LEFT JOIN heartbeats h ON h.env_id = e.env_id AND job_kind = 'scheduler' AND beat_at <= {_AS_OF}
GROUP BY e.env_id
"""

SCHEDULER_UPTIME_SQL = """
WITH beats AS (
    SELECT *, beat_at > lag(beat_at) OVER (PARTITION BY env_id ORDER BY beat_at) + INTERVAL 30 SECOND AS after_gap
    FROM (SELECT DISTINCT env_id, beat_at FROM heartbeats WHERE job_kind = 'scheduler' AND beat_at IS NOT NULL)
), stretches AS (
    SELECT env_id, min(beat_at) AS up_from, max(beat_at) AS up_to, count(*) AS n_beats
    FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY env_id ORDER BY beat_at) AS stretch FROM beats)
    GROUP BY env_id, stretch
)
SELECT *, date_diff('microsecond', up_to, lead(up_from) OVER (PARTITION BY env_id ORDER BY up_from)) / 1e6
              AS outage_seconds
FROM stretches
"""

ZOMBIE_TASK_UPDATE_SQL = f"""
WITH beats AS (
    SELECT job_id, max(beat_at) AS last_beat FROM heartbeats WHERE job_kind = 'task' AND beat_at <= {_AS_OF} GROUP BY 1
), checked AS (
    SELECT *, coalesce(run_state = 'running' AND greatest(started_at, last_beat) < {_AS_OF} - INTERVAL 300 SECOND,
                       false) AS was_zombie
    FROM task_runs LEFT JOIN beats USING (job_id)
)
SELECT job_id, if(was_zombie, 'failed', run_state) AS run_state, if(was_zombie, {_AS_OF}, ended_at) AS ended_at,
       was_zombie, if(was_zombie, attempt + 1, NULL) AS retry_attempt
FROM checked
"""

WORKFLOW_RUN_SUMMARY_SQL = """
SELECT workflow_id, run_ts, count(DISTINCT task_name) AS n_tasks, count(*) AS n_attempts,
       count(*) FILTER (is_final AND run_state IN ('failed', 'upstream_failed')) AS n_failed,
       CASE WHEN n_failed + count(*) FILTER (is_final AND run_state IN ('success', 'skipped')) < n_tasks
                THEN 'unfinished'
            WHEN n_failed > 0 THEN 'failed'
            ELSE 'success' END AS run_status,
       min(started_at) AS first_start, max(ended_at) AS last_end
FROM (SELECT *, job_id = max(job_id) OVER (PARTITION BY workflow_id, run_ts, task_name) AS is_final FROM task_runs)
GROUP BY workflow_id, run_ts
"""

OWNER_RELIABILITY_SQL = """
SELECT coalesce(nullif([task FOR task IN tasks IF task.task_name = r.task_name][-1].task_owner, ''),
                nullif(default_owner, ''), 'unassigned') AS owner_name,
       run_ts::DATE AS run_date, count(*) AS n_attempts, count(*) FILTER (run_state = 'failed') AS n_failed,
       count(*) FILTER (attempt > 1) AS n_retries,
       sum(greatest(date_diff('microsecond', started_at, ended_at), 0)) / 1e6 AS busy_seconds
FROM task_runs r LEFT JOIN workflows USING (workflow_id) GROUP BY 1, 2
"""

CONCURRENCY_PEAKS_SQL = """
WITH spans AS (
    FROM task_runs WHERE ended_at > started_at
), moments AS (
    SELECT *, date_diff('microsecond', moment, lead(moment) OVER (PARTITION BY env_id ORDER BY moment)) AS micros
    FROM (SELECT env_id, started_at AS moment FROM spans UNION SELECT env_id, ended_at FROM spans)
), loads AS (
    SELECT m.env_id, moment, micros, count(*) AS n
    FROM moments m JOIN spans s ON s.env_id = m.env_id AND started_at <= moment AND moment < ended_at
    GROUP BY ALL
)
SELECT env_id, max(n) AS peak_tasks, first(moment ORDER BY n DESC, moment) AS peak_at,
       sum(micros) / 1e6 AS busy_seconds, coalesce(sum(micros) FILTER (n > 32), 0) / 1e6 AS seconds_over_limit
FROM loads GROUP BY env_id
"""

NAMED_OUTPUTS_SQL = """
SELECT job_id, outputs.n_rows, outputs.score, outputs.target_path FROM task_runs WHERE run_state = 'success'
"""

SQL_TABLE_TRANSFER_SQL = """
SELECT job_id, workflow_id, task_name, run_ts, attempt, run_state, input_bytes, started_at, ended_at FROM task_runs
"""

RENDERED_FIELDS_RETENTION_SQL = """
SELECT job_id, workflow_id, task_name, run_ts,
       (row_number() OVER (PARTITION BY workflow_id, task_name ORDER BY run_ts DESC, job_id DESC))::INT AS recency,
       rendered_fields
FROM task_runs WHERE rendered_fields IS NOT NULL QUALIFY recency <= 30
"""

TASK_GRAPH_CHECK_SQL = f"""{_GRAPHS}, stuck AS (
    SELECT r.workflow_id, r.after AS task_name
    FROM reach c JOIN reach r ON r.workflow_id = c.workflow_id AND r.before = c.after
    WHERE c.before = c.after
), free_edges AS (
    FROM edges e ANTI JOIN stuck s ON s.workflow_id = e.workflow_id AND s.task_name = e.after
), walks AS (
    SELECT workflow_id, task_name, 0 AS steps FROM nodes ANTI JOIN stuck USING (workflow_id, task_name)
    UNION
    SELECT w.workflow_id, e.after, steps + 1
    FROM walks w JOIN free_edges e ON e.workflow_id = w.workflow_id AND e.before = w.task_name
), below AS (
    SELECT workflow_id, before AS task_name, bool_or(before = after) AS loops, count(*) FILTER (before != after) AS n
    FROM reach GROUP BY ALL
)
SELECT workflow_id, task_name, coalesce(loops, false) AS on_cycle, max(steps) AS stage, coalesce(n, 0) AS n_downstream
FROM nodes LEFT JOIN below USING (workflow_id, task_name) LEFT JOIN walks USING (workflow_id, task_name)
GROUP BY ALL
"""

BLOCKED_TASK_ROOT_CAUSES_SQL = f"""{_GRAPHS}, blocked AS (
    SELECT workflow_id, run_ts, task_name, count(*) OVER (PARTITION BY workflow_id, run_ts) AS n_blocked
    FROM finals WHERE run_state = 'upstream_failed'
), walks AS (
    SELECT workflow_id, run_ts, task_name AS cause, task_name, 0 AS steps FROM finals WHERE run_state = 'failed'
    UNION
    SELECT w.workflow_id, w.run_ts, cause, b.task_name, steps + 1
    FROM walks w
    JOIN edges e ON e.workflow_id = w.workflow_id AND e.before = w.task_name
    JOIN blocked b ON b.workflow_id = w.workflow_id AND b.run_ts = w.run_ts AND b.task_name = e.after
    WHERE steps < n_blocked
)
SELECT workflow_id, run_ts, task_name, count(DISTINCT cause) AS n_causes,
       first(cause ORDER BY steps, cause) AS nearest_cause, min(steps) AS distance
FROM blocked LEFT JOIN walks USING (workflow_id, run_ts, task_name) GROUP BY ALL
"""

RUN_CRITICAL_PATH_SQL = f"""{_GRAPHS}, work AS (
    SELECT workflow_id, run_ts, task_name, greatest(date_diff('microsecond', started_at, ended_at), 0) AS micros
    FROM (SELECT DISTINCT workflow_id, run_ts FROM task_runs)
    JOIN nodes USING (workflow_id) LEFT JOIN finals USING (workflow_id, run_ts, task_name)
    WHERE workflow_id NOT IN (SELECT workflow_id FROM reach WHERE before = after)
), chains AS (
    FROM work
    UNION
    SELECT c.workflow_id, c.run_ts, w.task_name, c.micros + w.micros
    FROM chains c
    JOIN edges e ON e.workflow_id = c.workflow_id AND e.before = c.task_name
    JOIN work w ON w.workflow_id = c.workflow_id AND w.run_ts = c.run_ts AND w.task_name = e.after
)
SELECT workflow_id, run_ts, work_seconds, max(micros) / 1e6 AS critical_seconds,
       first(task_name ORDER BY micros DESC, task_name) AS last_task
FROM chains JOIN (SELECT workflow_id, run_ts, sum(micros) / 1e6 AS work_seconds FROM work GROUP BY ALL)
    USING (workflow_id, run_ts)
GROUP BY ALL
"""

ORPHANED_ATTEMPTS_SQL = f"""
SELECT job_id, env_id, workflow_id, task_name, run_state, scheduler_last_seen
FROM task_runs LEFT JOIN (
    SELECT env_id, max(beat_at) AS scheduler_last_seen FROM heartbeats
    WHERE job_kind = 'scheduler' AND beat_at <= {_AS_OF} GROUP BY env_id
) USING (env_id)
WHERE run_state IN ('queued', 'running') AND (scheduler_last_seen >= {_AS_OF} - INTERVAL 30 SECOND) IS NOT TRUE
"""

RUN_DEADLINE_MISSES_SQL = f"""
SELECT workflow_id, run_ts, run_status,
       run_ts + INTERVAL 1 DAY + to_seconds(coalesce(deadline_seconds, 3600)) AS deadline,
       date_diff('microsecond', deadline, if(run_status IN ('success', 'failed'), last_end, {_AS_OF})) / 1e6
           AS seconds_late
FROM (
    SELECT workflow_id, run_ts, run_status, last_end FROM ({WORKFLOW_RUN_SUMMARY_SQL})
    UNION ALL SELECT workflow_id, run_date::TIMESTAMP, 'not_started', NULL FROM ({MISSING_RUNS_SQL}) WHERE is_due
) LEFT JOIN workflow_limits USING (workflow_id)
WHERE run_ts = run_ts::DATE AND seconds_late > 0 AND deadline < {_AS_OF}
"""

TASK_DEADLINE_MISSES_SQL = f"""
WITH finals AS (
    FROM task_runs WHERE run_ts = run_ts::DATE
    QUALIFY job_id = max(job_id) OVER (PARTITION BY workflow_id, run_ts, task_name)
)
SELECT workflow_id, run_ts, task_name, run_state,
       run_ts + INTERVAL 1 DAY + to_seconds(coalesce(
           [own.allowance_seconds FOR own IN task_deadlines IF own.task_name = finals.task_name][-1], deadline_seconds
       )) AS deadline,
       date_diff('microsecond', deadline, if(run_state IN ('success', 'skipped'), ended_at, {_AS_OF})) / 1e6
           AS seconds_late
FROM finals JOIN workflow_limits USING (workflow_id)
WHERE seconds_late > 0 AND deadline < {_AS_OF}
"""

RUN_HISTORY_PURGE_SQL = """
WITH jobs AS (
    SELECT job_id, env_id,
           max(greatest(run_ts, started_at, ended_at)) OVER (PARTITION BY workflow_id, run_ts) < DATE '2025-01-30'
           AND run_ts < max(run_ts) OVER (PARTITION BY workflow_id) AS expired
    FROM task_runs
), judged AS (
    SELECT 'task_runs' AS table_name, env_id, job_id, expired FROM jobs
    UNION ALL SELECT 'task_logs', l.env_id, job_id, coalesce(expired, shipped_at < DATE '2025-01-30')
              FROM task_logs l LEFT JOIN jobs USING (job_id)
    UNION ALL SELECT 'heartbeats', h.env_id, job_id, coalesce(expired, received_at < DATE '2025-01-30')
              FROM heartbeats h LEFT JOIN jobs USING (job_id)
)
SELECT table_name, env_id, count(*) FILTER (NOT expired) AS n_kept, count(*) FILTER (expired) AS n_archived,
       count(DISTINCT job_id) FILTER (expired) AS n_jobs_archived
FROM judged GROUP BY ALL
"""

WORKFLOW_CONCURRENCY_LIMITS_SQL = """
WITH spans AS (
    FROM (
        SELECT workflow_id, 'tasks' AS counted, started_at, ended_at FROM task_runs
        UNION ALL
        SELECT workflow_id, 'runs', min(started_at), max(ended_at) FROM task_runs GROUP BY workflow_id, run_ts
    ) WHERE ended_at > started_at
), moments AS (
    SELECT *, date_diff('microsecond', moment, lead(moment) OVER (PARTITION BY workflow_id, counted ORDER BY moment))
                  AS micros
    FROM (SELECT DISTINCT workflow_id, counted, unnest([started_at, ended_at]) AS moment FROM spans)
), loads AS (
    SELECT workflow_id, counted, moment, micros, count(*) AS n,
           coalesce(if(counted = 'tasks', max_active_tasks, max_active_runs), 16) AS max_active
    FROM moments JOIN spans USING (workflow_id, counted) LEFT JOIN workflow_limits USING (workflow_id)
    WHERE started_at <= moment AND moment < ended_at
    GROUP BY ALL
)
SELECT workflow_id, counted, max_active, max(n) AS peak, first(moment ORDER BY n DESC, moment) AS peak_at,
       sum(micros) / 1e6 AS busy_seconds, coalesce(sum(micros) FILTER (n > max_active), 0) / 1e6 AS seconds_over_limit
FROM loads GROUP BY workflow_id, counted, max_active
"""
