"""DuckDB reference queries for the custom jobs, except full Unicode case folding, which DuckDB lacks."""

REPORT_FIELDS_SQL = r"""
SELECT report_id, n::INT AS line_no, trim(split_part(line, ':', 1), e' \t\r') AS field_name,
       trim(line[strpos(line, ':') + 1:], e' \t\r') AS field_value
FROM package_reports, unnest(string_split(report_text, chr(10))) WITH ORDINALITY AS t(line, n)
WHERE contains(line, ':')
"""

SMOOTHED_DURATIONS_SQL = """
SELECT workflow_id, task_name, count(*) AS n_attempts,
       list_reduce(list(date_diff('microsecond', started_at, ended_at) / 1e6 ORDER BY started_at, job_id),
                   lambda smoothed, seconds: 0.75 * smoothed + 0.25 * seconds) AS smoothed_seconds
FROM task_runs WHERE run_state = 'success' AND ended_at >= started_at GROUP BY workflow_id, task_name
"""

ARRIVAL_COUNTS_SQL = """
SELECT event_ts::DATE AS event_day, received_at::DATE AS arrival_day, count(DISTINCT payload_id) AS n_payloads,
       max(event_ts) AS latest_ts
FROM order_payloads GROUP BY ALL
"""
