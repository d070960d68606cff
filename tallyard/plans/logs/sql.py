"""DuckDB reference queries for the log jobs, run against views named after the source tables."""

PARSED_LINES = r"""
WITH lines AS (
    SELECT DISTINCT * FROM task_logs
), cut AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS doc, regexp_extract(
        line_text, '(?s)^\[(.{23})\] (\{\{?)([^{}:]+):([0-9]+)(\}\}?) ([A-Z]+) - (.*)$',
        ['time', 'opening', 'file', 'number', 'closing', 'level', 'message']
    ) AS t
    FROM lines
), fields AS (
    SELECT *, CASE
        WHEN t.time != '' AND len(t.opening) = len(t.closing) THEN [t.time, t.file, t.number, t.level, t.message]
        WHEN json_type(doc, ['asctime', 'filename', 'lineno', 'levelname', 'message'])
             = ['VARCHAR', 'VARCHAR', 'UBIGINT', 'VARCHAR', 'VARCHAR']
            THEN doc ->> ['asctime', 'filename', 'lineno', 'levelname', 'message']
    END AS f
    FROM cut
), timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}') AND regexp_full_match(f[2], '[^{}:]+')
             AND regexp_full_match(f[3], '\d{1,9}') AND regexp_full_match(f[4], '[A-Z]+')
        THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S,%g')
    END AS logged_at, if(logged_at IS NULL, NULL, f) AS record
    FROM fields
), parsed AS (
    SELECT job_id, line_no, CASE WHEN record IS NULL THEN 'raw' WHEN doc IS NULL THEN 'text' ELSE 'json' END AS layout,
           logged_at, record[2] AS filename, record[3]::INT AS lineno, record[4] AS log_level, record[5] AS message,
           line_text, env_id, shipped_at
    FROM timed
)
"""

PARSED_LOG_LINES_SQL = (
    f"{PARSED_LINES} SELECT * EXCLUDE (env_id, shipped_at) FROM parsed"
)

MULTILINE_LOG_RECORDS_SQL = f"""{PARSED_LINES}
SELECT job_id, min(line_no) AS line_no, any_value(logged_at) AS logged_at, any_value(log_level) AS log_level,
       count(*) AS n_lines, string_agg(coalesce(message, line_text, ''), chr(10) ORDER BY line_no) AS full_message
FROM (SELECT *, count(logged_at) OVER (PARTITION BY job_id ORDER BY line_no) AS entry FROM parsed)
GROUP BY job_id, entry
"""

ERROR_SIGNATURES_SQL = f"""{PARSED_LINES}
SELECT log_level, regexp_replace(message, '[0-9]+', '#', 'g') AS signature, count(*) AS n_records,
       count(DISTINCT job_id) AS n_jobs, count(DISTINCT env_id) AS n_envs,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM parsed WHERE log_level IN ('WARNING', 'ERROR', 'CRITICAL') GROUP BY ALL
"""

FAILURE_CAUSES_SQL = r"""
WITH logs AS (
    SELECT job_id, count(DISTINCT line_no) AS n,
           arg_max(line_text, line_no) FILTER (regexp_full_match(line_text, '(?s)[\w.]*(Error|Exception)(: .*)?'))
               AS raised
    FROM task_logs GROUP BY job_id
)
SELECT job_id, workflow_id, task_name, coalesce(n, 0) AS n_lines, regexp_extract(raised, '^[\w.]+') AS exception_name,
       CASE WHEN raised != exception_name THEN raised[len(exception_name) + 3:] END AS detail
FROM task_runs LEFT JOIN logs USING (job_id) WHERE run_state = 'failed'
"""

DATASET_COPY_SQL = "SELECT * FROM task_logs"

TASK_LOG_FILING_SQL = r"""
WITH placed AS (
    SELECT DISTINCT *, regexp_extract(
        log_path, '^([^/]+)/([^/]+)/(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)\+00:00/(\d{1,9})\.log$',
        ['workflow', 'task', 'time', 'attempt']
    ) AS p
    FROM task_logs
)
SELECT env_id, p.workflow AS workflow_name, p.task AS task_name, try_strptime(p.time, '%Y-%m-%dT%H:%M:%S') AS run_ts,
       p.attempt::INT AS attempt, count(*) AS n_lines, count(DISTINCT job_id) AS n_jobs,
       coalesce(sum(strlen(line_text)), 0)::BIGINT AS n_bytes
FROM placed WHERE run_ts IS NOT NULL GROUP BY ALL
"""

LOG_PASSWORD_REDACTION_SQL = """
WITH patterns AS (
    SELECT env_id, string_agg(regexp_escape(conn_password), '|' ORDER BY len(conn_password) DESC) AS pattern
    FROM saved_connections WHERE conn_password != '' GROUP BY env_id
)
SELECT job_id, line_no, coalesce(regexp_replace(line_text, pattern, '***', 'g'), line_text) AS redacted_text,
       coalesce(len(regexp_extract_all(line_text, pattern)), 0)::INT AS n_hidden
FROM (SELECT DISTINCT * FROM task_logs) LEFT JOIN patterns USING (env_id)
"""

LOG_ROTATION_SQL = """
WITH sized AS (
    SELECT *, coalesce(strlen(line_text), 0) + 1 AS size,
           sum(size) OVER (PARTITION BY env_id ORDER BY shipped_at, job_id, line_no) - size AS start
    FROM (SELECT DISTINCT * FROM task_logs)
)
SELECT limit_bytes, env_id, (start // limit_bytes)::BIGINT AS file_no, count(*) AS n_lines,
       sum(size)::BIGINT AS n_bytes, arg_min(job_id, start) AS first_job_id, arg_min(line_no, start) AS first_line_no
FROM (SELECT *, unnest([10000000, 10000])::BIGINT AS limit_bytes FROM sized)
GROUP BY limit_bytes, env_id, file_no
QUALIFY row_number() OVER (PARTITION BY limit_bytes, env_id ORDER BY file_no DESC) <= 3
"""

LOG_ARCHIVE_EXPORT_SQL = """
WITH files AS (
    SELECT env_id, job_id, max(shipped_at)::DATE AS archive_day,
           string_agg(coalesce(line_text, '') || chr(10), '' ORDER BY line_no) AS text
    FROM (SELECT DISTINCT * FROM task_logs) GROUP BY env_id, job_id
)
SELECT env_id, job_id, archive_day, row_number() OVER (PARTITION BY env_id, archive_day ORDER BY job_id) AS member_no,
       strlen(text) AS n_bytes, sha256(text) AS content_sha256
FROM files
"""

CONSOLE_LOG_LINES_SQL = r"""
WITH cut AS (
    SELECT *, regexp_replace(line_text, '\x1b\[[0-9;]*m', '', 'g') AS plain_text,
           regexp_extract(plain_text, '(?s)^\[(.{23})\] (\{\{?)([^{}:]+):([0-9]{1,9})(\}\}?) ([A-Z]+) - (.*)$',
                          ['time', 'opening', 'file', 'number', 'closing', 'level', 'message']) AS f,
           regexp_extract(plain_text, '(?s)^(.{23}) ([A-Z]+) - (.*)$', ['time', 'level', 'message']) AS s
    FROM (SELECT DISTINCT * FROM task_logs)
), fields AS (
    SELECT *, f.time != '' AND len(f.opening) = len(f.closing) AS is_full,
           if(is_full, [f.time, f.file, f.number, f.level, f.message], [s.time, NULL, NULL, s.level, s.message])
               AS parts
    FROM cut
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(parts[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}')
                   THEN try_strptime(parts[1], '%Y-%m-%d %H:%M:%S,%g') END AS logged_at,
           if(logged_at IS NULL, NULL, parts) AS record
    FROM fields
)
SELECT job_id, line_no, plain_text IS DISTINCT FROM line_text AS is_coloured,
       CASE WHEN record IS NULL THEN 'other' WHEN is_full THEN 'full' ELSE 'simple' END AS layout, logged_at,
       record[2] AS filename, record[3]::INT AS lineno, record[4] AS log_level, record[5] AS message, plain_text
FROM timed
"""

LOG_DELIVERY_AUDIT_SQL = """
WITH steps AS (
    SELECT *, greatest(lag(line_no) OVER (PARTITION BY job_id ORDER BY line_no), 0) + 1 AS expected
    FROM (SELECT DISTINCT job_id, line_no, shipped_at FROM task_logs)
), logs AS (
    SELECT job_id, count(*) AS n, sum(greatest(line_no::BIGINT - expected, 0))::BIGINT AS lost,
           count(*) FILTER (line_no > expected) AS gaps, min(expected) FILTER (line_no > expected) AS first_missing,
           max(shipped_at) AS shipped_at
    FROM steps GROUP BY job_id
)
SELECT job_id, coalesce(n, 0) AS n_lines, coalesce(lost, 0) AS n_missing, coalesce(gaps, 0) AS n_gaps, first_missing,
       date_diff('microsecond', ended_at, shipped_at) / 1e6 AS delay_seconds,
       CASE WHEN n IS NULL THEN 'no_log' WHEN run_ts IS NULL THEN 'no_attempt' WHEN gaps > 0 THEN 'gaps' ELSE 'ok' END
           AS status
FROM logs FULL JOIN task_runs USING (job_id) WHERE n > 0 OR started_at IS NOT NULL
"""

LOG_SEARCH_EXPORT_SQL = """
WITH known AS (
    SELECT job_id, run_state,
           concat_ws('-', workflow_name, task_name, strftime(run_ts, '%Y-%m-%dT%H:%M:%S+00:00'), attempt) AS log_id
    FROM task_runs JOIN workflows USING (workflow_id)
)
SELECT DISTINCT job_id, line_no::BIGINT AS log_offset, log_id, coalesce(line_text, '') AS message, false AS is_end
FROM known JOIN task_logs USING (job_id)
UNION ALL
SELECT job_id, coalesce(max(line_no), 0)::BIGINT + 1, log_id, 'end_of_log', true
FROM known LEFT JOIN task_logs USING (job_id) WHERE run_state IN ('success', 'failed') GROUP BY job_id, log_id
"""
