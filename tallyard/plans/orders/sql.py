"""DuckDB SQL equivalents of the order jobs, run against views named after the source tables."""

# DuckDB's JSON parser accepts trailing commas and NaN/Infinity literals, so `outside_strings` is checked for those.
PAYLOAD_VIEWS = r"""
WITH delivered AS (
    SELECT DISTINCT *, regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g') AS outside_strings
    FROM order_payloads
), shaped AS (
    SELECT *,
           coalesce(json_valid(payload) AND NOT regexp_matches(outside_strings, ',\s*[\]}]'), false) AS is_json,
           CASE WHEN is_json THEN json_type(payload) = 'OBJECT' ELSE false END AS is_object
    FROM delivered
), entries AS (
    SELECT payload_id, e.key AS order_id, min(e.id) AS place, count(*) AS copies,
           CASE WHEN arg_max(e.type, e.id) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN arg_max(e.value::VARCHAR, e.id) END AS number
    FROM shaped, json_each(CASE WHEN is_object THEN payload ELSE '{}' END) AS e
    GROUP BY payload_id, e.key
), tallies AS (
    SELECT payload_id, count(*) AS n_keys, sum(copies - 1) AS n_lost, bool_or(number IS NULL) AS has_bad_amount,
           max(abs(number::DOUBLE)) AS largest, sum(TRY_CAST(number AS DECIMAL(18,2))) AS cents,
           list_reduce(list(number::DOUBLE ORDER BY place), lambda a, b: a + b) AS added_up
    FROM entries GROUP BY payload_id
), payloads AS (
    SELECT payload_id, workflow_id, event_ts, received_at, event_ts::DATE AS run_date,
           CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'absent'
                WHEN NOT is_json OR regexp_matches(outside_strings, '(?i)nan|inf') THEN 'malformed'
                WHEN NOT is_object THEN 'not_object'
                WHEN has_bad_amount THEN 'bad_amount'
                WHEN largest >= 1e15 THEN 'out_of_range'
                ELSE 'valid' END AS verdict,
           is_object AND has_bad_amount IS NOT TRUE AS has_only_numbers,
           coalesce(n_keys, 0) AS n_orders, coalesce(n_lost, 0)::BIGINT AS n_overridden,
           coalesce(cents, 0) AS total, 0 + coalesce(added_up, 0) AS float_total
    FROM shaped LEFT JOIN tallies USING (payload_id)
), dated AS (
    FROM payloads WHERE verdict = 'valid' AND event_ts IS NOT NULL
), appearances AS (
    SELECT *, TRY_CAST(number AS DECIMAL(18,2)) AS amount
    FROM payloads JOIN entries USING (payload_id) WHERE verdict = 'valid'
)
"""

ORDER_TOTAL_REPORT_SQL = f"""{PAYLOAD_VIEWS}
SELECT payload_id, n_orders, float_total AS total_order_value,
       'Total order value is: ' || if(isnan(float_total), 'nan', printf('%.2f', float_total)) AS report
FROM payloads WHERE has_only_numbers
"""

DAILY_ORDER_REPORT_SQL = f"""{PAYLOAD_VIEWS}
SELECT run_date, count(*) AS n_payloads, sum(n_orders)::BIGINT AS n_orders,
       sum(total)::DECIMAL(28,2) AS total_order_value, 'Total order value is: ' || total_order_value AS report
FROM dated GROUP BY run_date
"""

ORDER_TABLE_TOTALS_SQL = """
SELECT o_orderdate::DATE AS run_date, count(*) AS n_orders,
       sum(o_totalprice::VARCHAR::DECIMAL(18,2))::DECIMAL(28,2) AS total_order_value
FROM orders WHERE o_orderdate IS NOT NULL AND abs(o_totalprice) < 1e15
GROUP BY run_date
"""

ORDER_TABLE_DAILY_REPORT_SQL = f"""
SELECT *, 'Total order value is: ' || total_order_value AS report FROM ({ORDER_TABLE_TOTALS_SQL})
"""

_COUNTS_BY_VALIDITY = """
       count(*) FILTER (verdict = 'valid') AS n_payloads,
       count(*) FILTER (verdict != 'valid') AS n_invalid,
       coalesce(sum(n_orders) FILTER (verdict = 'valid'), 0)::BIGINT AS n_orders,
       coalesce(sum(total) FILTER (verdict = 'valid'), 0)::DECIMAL(28,2) AS total_order_value
"""

LATEST_DAY_ORDER_RUN_SQL = f"""{PAYLOAD_VIEWS}
SELECT DATE '2025-02-28' AS run_date, {_COUNTS_BY_VALIDITY}, 'Total order value is: ' || total_order_value AS report
FROM payloads WHERE event_ts::DATE = DATE '2025-02-28'
"""

GRAND_ORDER_TOTAL_SQL = f"""{PAYLOAD_VIEWS}
SELECT if(grouping(workflow_id) = 1, 'all', 'workflow') AS scope, workflow_id, {_COUNTS_BY_VALIDITY}
FROM payloads GROUP BY ROLLUP (workflow_id)
"""

PAYLOAD_VALIDATION_SQL = f"""{PAYLOAD_VIEWS}
SELECT payload_id, verdict = 'valid' AS is_valid, verdict,
       if(is_valid, n_orders, NULL) AS n_orders, if(is_valid, n_overridden, NULL) AS n_overridden
FROM payloads
"""

ORDER_LINES_SQL = f"""{PAYLOAD_VIEWS}
SELECT payload_id, (row_number() OVER (PARTITION BY payload_id ORDER BY place) - 1)::INT AS pos,
       workflow_id, event_ts, order_id, number::DOUBLE AS amount
FROM appearances
"""

PAYLOAD_LOOKBACK_SQL = """
FROM order_payloads WHERE event_ts::DATE BETWEEN DATE '2025-02-27' AND DATE '2025-02-28'
"""

ORDER_BACKFILL_SQL = f"""{PAYLOAD_VIEWS}, missing AS (
    SELECT workflow_id, unnest(generate_series(start_date, DATE '2025-02-28', INTERVAL 1 DAY)) AS run_ts
    FROM workflows SEMI JOIN order_payloads USING (workflow_id)
    EXCEPT
    SELECT workflow_id, run_ts FROM task_runs WHERE task_name = 'load' AND run_state = 'success'
)
SELECT m.workflow_id, m.run_ts::DATE AS run_date, coalesce(sum(n_orders), 0)::BIGINT AS n_orders,
       coalesce(sum(total), 0)::DECIMAL(28,2) AS total_order_value
FROM missing m LEFT JOIN dated d ON d.workflow_id = m.workflow_id AND d.run_date = m.run_ts::DATE
GROUP BY m.workflow_id, m.run_ts
"""

LATE_PAYLOAD_REPAIR_SQL = f"""{PAYLOAD_VIEWS}
SELECT workflow_id, run_date, count(*) FILTER (received_at >= run_date + 1) AS n_late,
       coalesce(sum(total) FILTER (received_at < run_date + 1), 0)::DECIMAL(28,2) AS published_total,
       sum(total)::DECIMAL(28,2) AS repaired_total
FROM dated GROUP BY workflow_id, run_date HAVING n_late > 0
"""

ORDER_LEDGER_UPSERT_SQL = f"""{PAYLOAD_VIEWS}
SELECT workflow_id, order_id, amount, payload_id,
       CASE WHEN received_at < DATE '2025-02-22' THEN 'keep'
            WHEN min(received_at) OVER (PARTITION BY workflow_id, order_id) < DATE '2025-02-22' THEN 'update'
            ELSE 'insert' END AS action
FROM appearances
QUALIFY row_number() OVER (PARTITION BY workflow_id, order_id ORDER BY received_at DESC, payload_id DESC) = 1
"""

ORDER_RESTATEMENTS_SQL = f"""{PAYLOAD_VIEWS}
SELECT workflow_id, order_id, payload_id, event_ts,
       lag(amount) OVER (PARTITION BY workflow_id, order_id ORDER BY event_ts, payload_id) AS previous_amount,
       amount, (amount - previous_amount)::DECIMAL(28,2) AS difference
FROM appearances WHERE event_ts IS NOT NULL QUALIFY amount != previous_amount
"""

ORDER_TOTAL_TRENDS_SQL = f"""{PAYLOAD_VIEWS}, calendar AS (
    SELECT workflow_id, unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM dated GROUP BY workflow_id
), days AS (
    SELECT workflow_id, run_date, coalesce(sum(total), 0)::DECIMAL(28,2) AS day_total
    FROM calendar LEFT JOIN dated USING (workflow_id, run_date) GROUP BY ALL
)
SELECT *,
       (sum(day_total) OVER (PARTITION BY workflow_id ORDER BY run_date ROWS 6 PRECEDING))::DECIMAL(28,2) AS week_total,
       (sum(day_total) OVER (PARTITION BY workflow_id, last_day(run_date) ORDER BY run_date))::DECIMAL(28,2)
           AS month_total
FROM days
"""
