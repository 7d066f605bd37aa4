"""DuckDB reference SQL for validating ingested files."""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

# Defines the CTEs headers (file_name, header) and records (file_name, line_no, fields).
# Lines with malformed quoting have null fields.
PARSED_LINES = f"""
WITH parsed AS (
    SELECT *, IF(line_text != '' AND regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*'),
        [IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)],
        NULL) AS fields
    FROM extract_lines),
headers AS (SELECT file_name, coalesce(min(fields) FILTER (line_no = 0), []) AS header FROM parsed GROUP BY file_name),
records AS (SELECT file_name, line_no, fields FROM parsed WHERE line_no != 0 AND line_text != '')"""

FILE_CHECKS = f"""{PARSED_LINES}
SELECT *, CASE WHEN lower(file_name) NOT LIKE '%.csv' THEN 'unknown_suffix' WHEN n_records = 0 THEN 'no_data'
    WHEN len(missing_columns) > 0 THEN 'missing_columns' ELSE 'ok' END AS status
FROM (
    SELECT file_name, len(header)::INT AS n_columns, count(line_no) AS n_records,
        count(line_no) - count(fields) AS n_broken,
        count(*) FILTER (len(fields) < len(header)) AS n_short,
            count(*) FILTER (len(fields) > len(header)) AS n_surplus,
        [c FOR c IN ['BOUGHT', 'MAILED'] IF NOT list_contains([upper(h) FOR h IN header], c)] AS missing_columns
    FROM headers LEFT JOIN records USING (file_name) GROUP BY file_name, header)"""
