"""DuckDB reference queries for the environment jobs, run against views named after the input tables."""

from tallyard.plans.deploy.sql import (
    REQUIREMENT_PIN_CONFLICTS_SQL,
    REQUIREMENTS_CHECK_SQL,
)

REPORTED_VERSIONS_CTE = """
WITH versions AS (
    SELECT *, nullif(array_to_string([
        regexp_extract(line, '[0-9].*') FOR line IN string_split(report_text, chr(10))
        IF contains(line, 'Version') AND regexp_matches(line, '[0-9]')
    ], chr(10)), '') AS actual
    FROM package_reports
), newest AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY env_id, package_name ORDER BY reported_at DESC, report_id DESC) = 1
)
"""

_LAYER_PRECEDENCE_CLAUSE = """
    QUALIFY row_number() OVER (
        PARTITION BY env_id, setting_name
        ORDER BY list_position(['fixed', 'startup', 'explicit', 'alias', 'default'], layer), setting_id DESC
    ) = 1
"""

STARTUP_SCRIPT_CHECK_SQL = r"""
WITH split AS (
    SELECT *, [rtrim(line, chr(10)) FOR line IN regexp_extract_all(startup_dump, '[^\n]*\n|[^\n]+')] AS lines,
           [line || chr(10) FOR line IN lines IF NOT regexp_matches(line, '^declare -[aAilnrtux]*r ')] AS kept
    FROM environments
)
SELECT env_id,
       CASE WHEN startup_exit IS NULL THEN 'skipped' WHEN startup_exit = 124 THEN 'timed_out' ELSE 'finished' END
           AS outcome,
       if(len(kept) = 0, '', array_to_string(kept, '')) AS stored_env,
       len(kept) AS n_kept, len(lines) - len(kept) AS n_dropped,
       coalesce(python_version = '3.10' OR python_version LIKE '3.10.%', false) AS python_ok
FROM split
"""

EFFECTIVE_SETTINGS_SQL = rf"""
WITH declared AS (
    SELECT env_id, n, regexp_extract(
        line, '^declare -(?:-|[A-Za-z]*[A-Za-qs-z]) (\w+)="((?:[^"\\]|\\.)*)"$', ['name', 'quoted']
    ) AS found
    FROM environments, unnest(string_split(startup_dump, chr(10))) WITH ORDINALITY AS t(line, n)
), assigned AS (
    FROM env_settings WHERE setting_value != '' AND layer IN ('fixed', 'explicit', 'alias', 'default')
    UNION ALL
    SELECT n, env_id, 'startup', found.name, regexp_replace(found.quoted, '\\(.)', '\1', 'g')
    FROM declared WHERE found.name != ''
)
SELECT env_id, setting_name, setting_value, layer FROM assigned {_LAYER_PRECEDENCE_CLAUSE}
"""

DATABASE_ENDPOINTS_SQL = f"""
WITH resolved AS (
    FROM env_settings WHERE setting_value != '' AND layer IN ('explicit', 'alias', 'default') {_LAYER_PRECEDENCE_CLAUSE}
), wide AS (
    SELECT env_id, map(list(setting_name), list(setting_value)) AS s FROM resolved GROUP BY env_id
), cut AS (
    SELECT *, s['CORE__SQL_CONN'] AS uri,
           string_split(string_split(if(contains(uri, '/'), split_part(uri, '/', 3), uri), '@')[-1], ':') AS pieces,
           if(uri IS NULL, coalesce(s['POSTGRES_PORT'], '5432'), pieces[2]) AS port_text
    FROM wide WHERE s['CORE__EXECUTOR'] != 'SequentialExecutor'
)
SELECT env_id, if(uri IS NULL, 'settings', 'uri') AS origin,
       if(uri IS NULL, coalesce(s['POSTGRES_HOST'], 'postgres'), pieces[1]) AS host,
       CASE WHEN regexp_full_match(port_text, '[0-9]{{1,5}}') THEN port_text::INT END AS port
FROM cut
"""

MASKED_SETTINGS_SQL = r"""
SELECT setting_id, env_id, layer, setting_name,
       if(regexp_matches(lower(setting_name), 'password|secret|token'), '***',
          regexp_replace(setting_value, '(?s)(://[^:]*:).*@', '\1***@')) AS shown_value
FROM env_settings
"""

SETTINGS_DRIFT_SQL = f"""
WITH resolved AS (
    SELECT env_id, setting_name, image_tag, setting_value
    FROM env_settings JOIN environments USING (env_id)
    WHERE image_tag IS NOT NULL AND setting_value != '' AND layer IN ('fixed', 'explicit', 'alias', 'default')
      AND NOT regexp_matches(lower(setting_name), 'password|secret|token|conn')
    {_LAYER_PRECEDENCE_CLAUSE}
), usual AS (
    SELECT image_tag, setting_name, setting_value AS usual_value, count(*) AS n_usual,
           (sum(count(*)) OVER (PARTITION BY image_tag, setting_name))::BIGINT AS n_envs
    FROM resolved GROUP BY image_tag, setting_name, setting_value
    QUALIFY n_usual > n_envs / 2
)
FROM resolved JOIN usual USING (image_tag, setting_name) WHERE setting_value != usual_value
"""

VERSION_AUDIT_SQL = f"""{REPORTED_VERSIONS_CTE}
SELECT env_id, package_name, pinned_version AS expected, actual,
       CASE WHEN actual IS NULL THEN 'missing' WHEN actual = expected THEN 'ok' ELSE 'mismatch' END AS status
FROM environments JOIN version_pins USING (image_tag) LEFT JOIN newest USING (env_id, package_name)
WHERE is_required
"""

PACKAGE_VERSION_HISTORY_SQL = f"""{REPORTED_VERSIONS_CTE}, kept AS (
    FROM versions QUALIFY report_id = max(report_id) OVER (PARTITION BY env_id, package_name, reported_at)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY env_id, package_name ORDER BY reported_at)
            - row_number() OVER (PARTITION BY env_id, package_name, actual ORDER BY reported_at) AS island
    FROM kept
)
SELECT env_id, package_name, min(reported_at) AS valid_from,
       lead(min(reported_at)) OVER (PARTITION BY env_id, package_name ORDER BY min(reported_at)) AS valid_to,
       actual AS installed_version, count(*) AS n_reports
FROM islands GROUP BY env_id, package_name, actual, island
"""

PACKAGE_DEPENDENCY_CLOSURE_SQL = r"""
WITH RECURSIVE packages AS (
    SELECT env_id, regexp_replace(lower(trim(package_name, e' \t\r')), '[-_.]+', '-', 'g') AS name, report_text
    FROM package_reports
    QUALIFY row_number() OVER (PARTITION BY env_id, name ORDER BY reported_at DESC, report_id DESC) = 1
), edges AS (
    SELECT DISTINCT env_id, name, regexp_replace(lower(trim(listed, e' \t\r')), '[-_.]+', '-', 'g') AS needed
    FROM packages, unnest(string_split(regexp_extract(report_text, '(?m)^Requires:(.*)', 1), ',')) AS t(listed)
    WHERE needed != ''
), walks AS (
    SELECT env_id, name, needed, [name, needed] AS visited FROM edges WHERE name != needed
    UNION ALL
    SELECT w.env_id, w.name, e.needed, list_append(visited, e.needed)
    FROM walks w JOIN edges e ON e.env_id = w.env_id AND e.name = w.needed
    WHERE NOT list_contains(visited, e.needed)
)
SELECT w.env_id, w.name AS package_name, needed AS dependency, (min(len(visited)) - 1)::INT AS depth,
       bool_or(p.name IS NOT NULL) AS is_reported
FROM walks w LEFT JOIN packages p ON p.env_id = w.env_id AND p.name = w.needed
GROUP BY ALL
"""

CONNECTION_ENDPOINTS_SQL = """
SELECT connection_id,
       string_split(if(contains(conn_uri, '/'), split_part(conn_uri, '/', 3), conn_uri), '@')[-1] AS endpoint,
       string_split(endpoint, ':')[1] AS host,
       TRY_CAST(regexp_extract(endpoint, '^[^:]*:([0-9]{1,5})(:|$)', 1) AS INT) AS port
FROM saved_connections
"""

MASKED_CONNECTION_EXTRAS_SQL = """
WITH fields AS (
    SELECT connection_id, e.key AS field_name, e.value ->> '$' AS text,
           regexp_matches(lower(e.key), 'password|secret|token') OR e.type IN ('OBJECT', 'ARRAY') AS is_masked
    FROM saved_connections,
         json_each(if(json_valid(extra_json) AND starts_with(ltrim(extra_json), '{'), extra_json, '{}')) AS e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY connection_id, e.key)
)
SELECT connection_id, field_name, if(is_masked, '***', text) AS field_value, is_masked FROM fields
"""

REQUIREMENTS_INSTALL_PLAN_SQL = rf"""
WITH present AS (
    SELECT env_id, regexp_replace(lower(trim(package_name, e' \t\r')), '[-_.]+', '-', 'g') AS package_name,
           first(nullif(regexp_extract(report_text, '(?m)^Version:[ \t]*(\S*)', 1), '')
                 ORDER BY reported_at DESC, report_id DESC) AS installed
    FROM package_reports GROUP BY ALL
)
SELECT env_id, line_no, package_name, requested, installed,
       CASE WHEN requested != pinned THEN 'refuse'
            WHEN installed IS NULL THEN 'install'
            WHEN installed = requested THEN 'keep'
            ELSE 'replace' END AS action
FROM ({REQUIREMENT_PIN_CONFLICTS_SQL}) LEFT JOIN present USING (env_id, package_name)
"""

ENVIRONMENT_READINESS_SQL = f"""
WITH checks AS (
    SELECT env_id, outcome AS startup, python_ok, status AS constraints,
           (SELECT count(*) FROM ({VERSION_AUDIT_SQL}) a WHERE a.env_id = s.env_id AND a.status != 'ok')
               AS n_wrong_packages,
           (SELECT count(*) FROM ({REQUIREMENT_PIN_CONFLICTS_SQL}) c WHERE c.env_id = s.env_id AND requested != pinned)
               AS n_pin_conflicts,
           env_id IN (SELECT env_id FROM environments JOIN version_pins USING (image_tag)) AS has_pins
    FROM ({STARTUP_SCRIPT_CHECK_SQL}) s JOIN ({REQUIREMENTS_CHECK_SQL}) USING (env_id)
)
SELECT *, CASE WHEN startup = 'timed_out' OR NOT python_ok OR n_wrong_packages > 0 OR n_pin_conflicts > 0 THEN 'broken'
               WHEN NOT has_pins THEN 'unverified'
               WHEN constraints = 'warning' THEN 'warning'
               ELSE 'ready' END AS verdict
FROM checks
"""

STARTUP_TIME_REPORT_SQL = """
WITH timed AS (
    SELECT *, CASE WHEN startup_exit != 124 AND startup_seconds >= 0 AND startup_seconds < 1e9
                   THEN startup_seconds::VARCHAR::DECIMAL(18, 3) END AS run_seconds
    FROM environments
)
SELECT env_id, image_tag, run_seconds, (300 - run_seconds)::DECIMAL(18, 3) AS spare_seconds,
       median(run_seconds::DOUBLE) OVER (PARTITION BY image_tag) AS image_median_seconds,
       CASE WHEN startup_exit IS NULL THEN 'No startup script found, skipping execution.'
            WHEN startup_exit = 124 THEN 'Startup script timed out after 300 seconds.'
            ELSE concat('Finished running startup script.', ' Execution time: ' || run_seconds || 's.') END AS report
FROM timed
"""
