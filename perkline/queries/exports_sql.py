"""DuckDB reference SQL for the CSV export queries."""

from perkline.schemas import COLUMN_TYPES, ESSENTIAL_COLUMNS, ID_COLUMNS, TABLE_NAMES

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_UTC_OFFSET = f"(Z|[+-]{_HOUR_MINUTE})"
_TIMESTAMP = rf"(\d{{4}}-\d\d-\d\d|\d\d/\d\d/\d{{4}})([ T]{_HOUR_MINUTE}(:[0-5]\d(\.\d{{1,6}})?)?{_UTC_OFFSET}?)?"


def _parse_cell_sql(cell: str, dtype: str) -> str:
    iso_expr = rf"regexp_replace({cell}, '^(\d\d)/(\d\d)/(\d+)', '\3-\1-\2')"
    time_expr = f"regexp_replace(substr({cell}, 12), '{_UTC_OFFSET}$', '')"
    return {
        "string": cell,
        "bigint": rf"""CASE WHEN regexp_full_match({cell}, '[+-]?\d+(\.0)?')
            THEN try_cast(split_part({cell}, '.', 1) AS BIGINT) END""",
        "double": rf"""CASE WHEN regexp_full_match({cell}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast({cell} AS DOUBLE) END""",
        "boolean": f"""CASE WHEN lower({cell}) IN ('true', '1') THEN true
            WHEN lower({cell}) IN ('false', '0') THEN false END""",
        "timestamp_ntz": f"""CASE WHEN regexp_full_match({cell}, '{_TIMESTAMP}') AND {iso_expr} NOT LIKE '0000%'
            THEN try_cast(left({iso_expr}, 10) AS DATE) + coalesce(try_cast({time_expr} AS TIME), TIME '00:00')
            END""",
    }[dtype]


def _latest_export_sql(table: str, back: int = 0) -> str:
    return f"""(SELECT file_name FROM export_files WHERE file_name LIKE '%{table}%.csv'
        ORDER BY file_name DESC LIMIT 1 OFFSET {back})"""


SPLIT_LINES = f"""
SELECT *, regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') AND len(cells) = len(names) AS well_formed
FROM (
    SELECT line_id, file_name, exported_at, line_text, string_split(header_line, ',') AS names,
           [if(text IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'None'), NULL, text)
            FOR text IN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                         FOR field IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)]] AS cells
    FROM export_lines JOIN export_files USING (file_name)
    WHERE line_text <> ''
)
"""


def records(table: str, predicate: str) -> str:
    """Build SQL that parses export lines matching ``predicate`` and lists each line's unparseable columns."""
    column_types = COLUMN_TYPES[table]
    raw_exprs = ", ".join(
        f"cells[list_position(names, '{name}')] AS {name}_text" for name in column_types
    )
    parsed_exprs = ", ".join(
        f"{_parse_cell_sql(f'{name}_text', dtype)} AS {name}"
        for name, dtype in column_types.items()
    )
    parse_error_exprs = ", ".join(
        f"CASE WHEN {name}_text IS NOT NULL AND {name} IS NULL THEN '{name}' END"
        for name in sorted(column_types)
    )
    return f"""
    SELECT *, concat_ws(',', {parse_error_exprs}) AS unreadable
    FROM (SELECT *, {parsed_exprs} FROM (SELECT *, {raw_exprs} FROM ({SPLIT_LINES}) WHERE {predicate}))
    """


def loaded_rows_sql(table: str, back: int = 0) -> str:
    """Build SQL for the successfully parsed rows of a table's latest export, or the one ``back`` exports earlier."""
    return f"""
    SELECT {", ".join(COLUMN_TYPES[table])}
    FROM ({records(table, f"file_name = {_latest_export_sql(table, back)}")})
    WHERE well_formed AND unreadable = ''
    """


LATEST_LINES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM export_lines WHERE file_name = {_latest_export_sql(table)}"
    for table in TABLE_NAMES
)

LOADED_SESSIONS = loaded_rows_sql("sessions")

LOAD_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, file_name, count(line_id) AS n_lines,
           count(*) FILTER (NOT well_formed) AS n_malformed,
           count(*) FILTER (well_formed AND unreadable <> '') AS n_unreadable,
           count(*) FILTER (well_formed AND unreadable = '') AS n_loaded
    FROM {_latest_export_sql(table)} LEFT JOIN ({records(table, "true")}) USING (file_name)
    GROUP BY file_name
    """ for table in TABLE_NAMES)

INFERRED_COLUMN_TYPES = f"""
WITH header AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_position
    FROM (SELECT file_name, string_split(header_line, ',') AS names FROM export_files)
    WHERE file_name LIKE '%.csv'
), cell AS (
    SELECT header.*, line_id, cells[column_position] AS text
    FROM header LEFT JOIN (SELECT * FROM ({SPLIT_LINES}) WHERE well_formed) USING (file_name)
), counted AS (
    SELECT file_name, column_position, column_name,
           count(line_id) - count(text) AS n_missing, count(text) AS n_values,
           count({_parse_cell_sql("text", "bigint")}) AS n_bigint,
           count({_parse_cell_sql("text", "double")}) AS n_double,
           count({_parse_cell_sql("text", "boolean")}) AS n_boolean
    FROM cell GROUP BY ALL
)
SELECT file_name, column_position, column_name,
       CASE WHEN n_values = 0 THEN NULL WHEN n_bigint = n_values THEN 'bigint'
            WHEN n_double = n_values THEN 'double' WHEN n_boolean = n_values THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       n_missing, n_values, n_bigint, n_double, n_boolean
FROM counted
"""

LATEST_COLUMN_TYPES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, file_name, column_position, column_name,
           coalesce(inferred_type, 'string') AS stored_type
    FROM ({INFERRED_COLUMN_TYPES}) WHERE file_name = {_latest_export_sql(table)}
    """ for table in TABLE_NAMES)

_STORED_VALUES = ", ".join(
    f"CASE WHEN stored_type = '{dtype}' THEN {_parse_cell_sql('cells[column_position]', dtype)} END AS {dtype}_value"
    for dtype in ("bigint", "double", "boolean", "string")
)

TYPED_CELLS = f"""
SELECT table_name, column_position, column_name, stored_type, line_id, {_STORED_VALUES}
FROM ({LATEST_COLUMN_TYPES}) LEFT JOIN (SELECT * FROM ({SPLIT_LINES}) WHERE well_formed) USING (file_name)
"""

COLUMN_PROFILES = f"""
SELECT table_name, column_position, column_name, stored_type, count(line_id) AS n_rows,
       count(line_id) - count(number) - count(string_value) AS n_null,
       count(DISTINCT bigint_value) + count(DISTINCT double_value) + count(DISTINCT boolean_value)
           + count(DISTINCT string_value) AS n_distinct,
       min(number) AS min_number, max(number) AS max_number, avg(number) AS mean_number,
       min(string_value) AS min_text, max(string_value) AS max_text
FROM (SELECT *, coalesce(bigint_value::DOUBLE, double_value, boolean_value::DOUBLE) AS number FROM ({TYPED_CELLS}))
GROUP BY ALL
"""


def parseable_rows_sql(table: str) -> str:
    """Build SQL for the rows of a table's latest export whose essential columns have no parse errors."""
    return f"""
    SELECT line_id, {", ".join(COLUMN_TYPES[table])}
    FROM ({records(table, f"file_name = {_latest_export_sql(table)}")})
    WHERE well_formed AND NOT list_has_any(string_split(unreadable, ','), {list(ESSENTIAL_COLUMNS[table])})
    """


PARSED_TIMES = f"""
WITH wanted(file_name, column_name) AS (
    SELECT {_latest_export_sql("users")}, 'sign_up_date' UNION ALL
    SELECT {_latest_export_sql("sessions")}, 'session_start' UNION ALL
    SELECT {_latest_export_sql("hotels")}, unnest(['check_in_time', 'check_out_time'])
), written AS (
    SELECT line_id, column_name, cells[list_position(names, column_name)] AS raw_text
    FROM ({SPLIT_LINES}) JOIN wanted USING (file_name)
    WHERE well_formed AND list_contains(names, column_name)
)
SELECT *, CASE WHEN raw_text IS NULL THEN 'missing' WHEN parsed_time IS NULL THEN 'unreadable'
               ELSE 'ok' END AS parse_status
FROM (SELECT *, {_parse_cell_sql("raw_text", "timestamp_ntz")} AS parsed_time FROM written)
"""

ZONED_TIMES = f"""
SELECT * EXCLUDE (parse_status), regexp_extract(raw_text, '{_UTC_OFFSET}$') AS dropped_zone
FROM ({PARSED_TIMES})
WHERE parse_status = 'ok' AND regexp_matches(raw_text, '{_UTC_OFFSET}$')
"""

REJECTED_LINES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, line_id,
           CASE WHEN NOT well_formed THEN 'malformed' WHEN unreadable <> '' THEN 'unreadable'
                ELSE 'missing_id' END AS reason,
           CASE WHEN well_formed THEN coalesce(nullif(unreadable, ''), absent) END AS bad_columns
    FROM (
        SELECT *, concat_ws(',', {", ".join(f"if({c} IS NULL, '{c}', NULL)" for c in id_columns)}) AS absent
        FROM ({records(table, f"file_name = {_latest_export_sql(table)}")})
    )
    WHERE NOT well_formed OR unreadable <> '' OR absent <> ''
    """ for table, id_columns in ID_COLUMNS.items())

CHANGED_RECORDS = " UNION ALL ".join(f"""(
    WITH newer AS (SELECT * FROM ({loaded_rows_sql(table)}) WHERE {key} IS NOT NULL),
         older AS (SELECT * FROM ({loaded_rows_sql(table, back=1)}) WHERE {key} IS NOT NULL)
    SELECT DISTINCT '{table}' AS table_name, {key}::VARCHAR AS record_id,
           CASE WHEN {key} NOT IN (SELECT {key} FROM older) THEN 'added'
                WHEN {key} NOT IN (SELECT {key} FROM newer) THEN 'removed'
                ELSE 'changed' END AS change_type
    FROM ((FROM newer EXCEPT FROM older) UNION ALL (FROM older EXCEPT FROM newer))
    )""" for table, (key, *_) in ID_COLUMNS.items())

LATEST_SESSIONS = f"""
SELECT {", ".join(COLUMN_TYPES["sessions"])}, file_name
FROM ({records("sessions", "file_name LIKE '%sessions%.csv'")})
WHERE well_formed AND unreadable = '' AND session_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY exported_at DESC, file_name DESC, line_id DESC
) = 1
"""

EXPORTED_STAYS = f"""
SELECT line_id, file_name, trip_id, check_in_time, check_out_time,
       check_out_time::DATE - check_in_time::DATE AS nights, rooms, hotel_name, hotel_per_room_usd
FROM ({records("hotels", "file_name LIKE '%hotels%.csv'")})
WHERE well_formed AND unreadable = '' AND check_out_time::DATE > check_in_time::DATE
"""
