"""DuckDB reference queries for the deployment jobs that do not require zip extraction."""

_REQUIREMENTS_CTE = """
WITH requirements AS (
    SELECT env_id, side AS origin, file_bytes, decode(file_bytes, 'replace') AS text
    FROM stored_files
    WHERE file_path = 'requirements/requirements.txt' AND file_bytes IS NOT NULL AND side IN ('remote', 'local')
    QUALIFY row_number() OVER (PARTITION BY env_id ORDER BY side = 'local') = 1
)
"""

WORKFLOW_FOLDER_SYNC_SQL = """
WITH files AS (SELECT DISTINCT * FROM stored_files WHERE starts_with(file_path, 'dags/'))
SELECT env_id, file_path,
       CASE WHEN l.side IS NULL THEN 'insert'
            WHEN r.side IS NULL THEN 'delete'
            WHEN r.modified_at IS DISTINCT FROM l.modified_at OR r.size_bytes IS DISTINCT FROM l.size_bytes
                THEN 'update'
            ELSE 'keep' END AS action,
       if(action = 'keep', l.modified_at, r.modified_at) AS modified_at,
       if(action = 'keep', l.size_bytes, r.size_bytes) AS size_bytes,
       sha256(if(action = 'keep', l.file_bytes, r.file_bytes)) AS content_sha256
FROM (FROM files WHERE side = 'remote') r FULL JOIN (FROM files WHERE side = 'local') l USING (env_id, file_path)
"""

WORKFLOW_FILE_DISCOVERY_SQL = """
SELECT DISTINCT env_id, file_path, coalesce(contains(text, 'DAG') AND contains(text, 'flowkit'), false) AS has_marker
FROM (SELECT *, decode(file_bytes, 'replace') AS text FROM stored_files)
WHERE side = 'local' AND starts_with(file_path, 'dags/') AND ends_with(file_path, '.py')
"""

REQUIREMENTS_CHECK_SQL = f"""{_REQUIREMENTS_CTE}
SELECT env_id, origin, contains(text, '-c ') OR contains(text, '--constraint ') AS has_marker,
       CASE WHEN origin IS NULL THEN 'no_file' WHEN has_marker THEN 'ok' ELSE 'warning' END AS status
FROM environments LEFT JOIN requirements USING (env_id)
"""

REQUIREMENTS_BUNDLE_SQL = f"""{_REQUIREMENTS_CTE}, members AS (
    SELECT DISTINCT env_id, file_path[9:] AS name, file_bytes FROM stored_files
    WHERE side = 'local' AND regexp_full_match(file_path, 'plugins/[^./][^/]*') AND file_bytes IS NOT NULL
)
SELECT env_id, count(name) AS n_members, string_agg(name, '/' ORDER BY name) AS member_names,
       sha256(unhex(string_agg(hex(members.file_bytes), '' ORDER BY name))) AS content_sha256,
       rtrim(concat_ws(chr(10), '--find-links /opt/app/plugins', '--no-index', text), chr(10)) || chr(10)
           AS packaged_text
FROM requirements LEFT JOIN members USING (env_id) GROUP BY env_id, text
"""

REQUIREMENT_PIN_CONFLICTS_SQL = rf"""{_REQUIREMENTS_CTE}, lines AS (
    SELECT env_id, n::INT AS line_no, regexp_replace(regexp_extract(line, '^[^#;]*'), '[ \t\r]', '', 'g') AS line
    FROM requirements, unnest(string_split(text, chr(10))) WITH ORDINALITY AS t(line, n)
), exact AS (
    SELECT env_id, line_no, regexp_replace(lower(regexp_extract(line, '^[\w.-]+')), '[-_.]+', '-', 'g') AS package_name,
           string_split(line, '==')[-1] AS requested
    FROM lines WHERE regexp_full_match(line, '[A-Za-z0-9][\w.-]*(\[.*\])?==[A-Za-z0-9.]+')
)
SELECT exact.*, pinned_version AS pinned,
       CASE WHEN pinned IS NULL THEN 'unpinned' WHEN pinned = requested THEN 'ok' ELSE 'conflict' END AS status
FROM exact LEFT JOIN environments USING (env_id) LEFT JOIN version_pins USING (image_tag, package_name)
"""
