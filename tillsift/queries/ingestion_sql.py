"""DuckDB SQL for CSV ingestion."""

from tillsift.queries.shared_sql import CSV_HEADER, SOURCE, csv_lines, csv_records

_FILE_PROFILES = f"""(
    SELECT file_name,
        max(number) - (arg_max(piece, number) = '')::INT AS line_count,
        count(*) FILTER (piece LIKE '%0D ') - (arg_max(piece, number) LIKE '%0D ')::INT
            AS crlf_lines,
        NOT bool_or(regexp_matches(piece, '[89A-F][0-9A-F] ')) AS is_ascii,
        max(number) > 1 AND arg_max(piece, number) = '' AS ends_with_newline,
        count(*) FILTER (is_record) AS record_count,
        count(*) FILTER (is_malformed) AS malformed_records,
        min(number) FILTER (is_malformed) AS first_malformed_line,
        bool_or(number = 1 AND line IS NOT DISTINCT FROM '{CSV_HEADER}') AS has_header
    FROM {csv_lines("landing_files")} GROUP BY file_name
)"""

CSV_HEADER_CHECK = f"""
SELECT file_name,
    CASE WHEN content IS NULL THEN 'unreadable' WHEN has_header THEN 'ok' ELSE 'bad_header' END
        AS status
FROM landing_files LEFT JOIN {_FILE_PROFILES} USING (file_name)
"""

CSV_STRUCTURE_PROFILE = f"""
SELECT file_name, octet_length(content) AS byte_count, profile.* EXCLUDE (file_name, has_header)
FROM landing_files LEFT JOIN {_FILE_PROFILES} AS profile USING (file_name)
"""

BRONZE_LOAD_SNAPSHOT = f"SELECT {SOURCE} FROM {csv_records('snapshot_files')}"

LANDING_LOAD_MANIFEST = f"""
SELECT file_name, received_at, sha256(content) AS checksum,
    CASE WHEN content IS NULL THEN 'unreadable'
        WHEN original != file_name THEN 'replay'
        WHEN NOT has_header THEN 'bad_header'
        WHEN malformed_records > 0 THEN 'malformed'
        ELSE 'loaded' END AS status,
    if(status = 'replay', original, NULL) AS replay_of,
    if(status = 'loaded', record_count, 0) AS loaded_rows
FROM (
    SELECT *,
        first(file_name) OVER (PARTITION BY content ORDER BY received_at, file_name) AS original
    FROM landing_files
)
LEFT JOIN {_FILE_PROFILES} USING (file_name)
"""

LOADED_FILES = f"""(
    SELECT * FROM landing_files
    WHERE file_name IN (SELECT file_name FROM ({LANDING_LOAD_MANIFEST}) WHERE status = 'loaded')
)"""

BRONZE_APPEND_LANDING = f"SELECT file_name, {SOURCE} FROM {csv_records(LOADED_FILES)}"

STREAM_BRONZE_FILES = f"SELECT {SOURCE} FROM {csv_records(LOADED_FILES)}"
