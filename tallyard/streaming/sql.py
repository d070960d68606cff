"""DuckDB reference queries for each stream's expected output after it has processed all input."""

from tallyard.plans.environments.sql import REPORTED_VERSIONS_CTE
from tallyard.plans.logs.sql import PARSED_LINES
from tallyard.plans.orders.sql import (
    ORDER_TABLE_TOTALS_SQL,
    ORDER_TOTAL_REPORT_SQL,
    PAYLOAD_VIEWS,
)

_FEED_END = "TIMESTAMP '2025-03-01 00:20:00'"

REPORT_LINES_SQL = f"SELECT payload_id, report FROM ({ORDER_TOTAL_REPORT_SQL})"

WINDOWED_ORDER_TOTALS_SQL = ORDER_TABLE_TOTALS_SQL

TIMELY_DAILY_TOTALS_SQL = f"""{PAYLOAD_VIEWS}
SELECT run_date, count(*) AS n_payloads, sum(n_orders)::BIGINT AS n_orders,
       sum(total)::DECIMAL(28,2) AS total_order_value
FROM dated WHERE received_at <= event_ts + INTERVAL 24 HOUR GROUP BY run_date
"""

CURRENT_LEDGER_SQL = f"""{PAYLOAD_VIEWS}
SELECT workflow_id, order_id, amount, event_ts, payload_id FROM appearances WHERE event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY workflow_id, order_id ORDER BY event_ts DESC, payload_id DESC) = 1
"""

HEARTBEAT_ALERTS_SQL = f"""
WITH beats AS (
    SELECT job_id, beat_at, count(*) FILTER (job_state IN ('success', 'failed')) AS n_closing
    FROM heartbeats
    WHERE job_kind = 'task' AND beat_at <= {_FEED_END} AND received_at <= beat_at + INTERVAL 600 SECOND
    GROUP BY ALL
)
SELECT job_id, beat_at AS last_seen, beat_at + INTERVAL 300 SECOND AS alert_at FROM beats
WINDOW in_time AS (PARTITION BY job_id ORDER BY beat_at)
QUALIFY sum(n_closing) OVER in_time = 0 AND coalesce(lead(beat_at) OVER in_time, {_FEED_END}) > alert_at
"""

HOURLY_LINE_COUNTS_SQL = f"""{PARSED_LINES}
SELECT env_id, date_trunc('hour', coalesce(logged_at, shipped_at)) AS hour_start,
       coalesce(log_level, 'raw') AS log_level, count(*) AS n_lines
FROM parsed GROUP BY ALL
"""

FAILURE_ALERTS_SQL = f"""{PARSED_LINES}
SELECT r.job_id, workflow_id, task_name, ended_at, count(line_no) AS n_errors, arg_min(message, line_no) AS first_error
FROM task_runs r
LEFT JOIN parsed p ON p.job_id = r.job_id AND log_level IN ('ERROR', 'CRITICAL')
    AND shipped_at BETWEEN ended_at - INTERVAL 600 SECOND AND ended_at + INTERVAL 600 SECOND
WHERE run_state = 'failed' AND ended_at IS NOT NULL GROUP BY ALL
"""

VERSION_DRIFT_SQL = f"""{REPORTED_VERSIONS_CTE}
SELECT env_id, package_name, report_id, pinned_version AS expected, actual,
       if(actual IS NULL, 'missing', 'mismatch') AS status
FROM newest JOIN environments USING (env_id) JOIN version_pins USING (image_tag, package_name)
WHERE actual IS DISTINCT FROM pinned_version
"""
