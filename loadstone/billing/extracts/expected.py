"""Expected results of the staging jobs, as DuckDB SQL over the archived file lines."""

from __future__ import annotations

from loadstone.billing.expected import (
    SOURCE_LIST,
    latest_per_device_sql,
    upserted_mirror_sql,
    numbered_batch_sql,
)
from loadstone.billing.model import FIRST_RUN, SECOND_RUN, THIRD_RUN

MANIFEST = """
    SELECT line_no AS entry_no, trim(split_part(line_text, '|', 2)) AS table_name,
           trim(split_part(line_text, '|', 3)) AS pattern, trim(split_part(line_text, '|', 4)) AS schema_file
    FROM staging_manifest
"""


def parsed_records_sql(
    manifest_sql: str,
    line_table: str = "extract_lines",
    schema_table: str = "schema_files",
) -> str:
    """Return SQL that parses the files matching the manifest entries, with valid values as canonical strings."""
    return rf"""
        WITH declared AS (
            SELECT e.table_name, e.pattern, json_extract_string(s.schema_json, '$.fields[*].name') AS names,
                   json_extract_string(s.schema_json, '$.fields[*].type') AS kinds
            FROM ({manifest_sql}) e JOIN {schema_table} s ON s.file_name = e.schema_file
        ), split AS (
            SELECT d.*, l.*, regexp_extract_all(l.line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1) AS fields,
                   unnest(generate_series(1, len(d.names))) AS place
            FROM declared d JOIN {line_table} l ON l.file_name GLOB d.pattern
            WHERE l.line_no > 1 AND regexp_matches(l.line_text, '\S')
        ), unquoted AS (
            SELECT *, kinds[place] AS kind,
                   nullif(if(fields[place] LIKE '"%', replace(fields[place][2:-2], '\"', '"'), fields[place]), '')
                       AS raw
            FROM split
        ), typed AS (
            SELECT *, CASE
                WHEN kind = 'string' THEN raw
                WHEN kind = 'long' AND regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS BIGINT)::VARCHAR
                WHEN kind = 'integer' AND regexp_full_match(raw, '[+-]?[0-9]+') THEN TRY_CAST(raw AS INTEGER)::VARCHAR
                WHEN kind = 'decimal(5,2)' AND regexp_full_match(raw, '[+-]?[0-9]+(\.[0-9][0-9]?)?')
                    THEN TRY_CAST(raw AS DECIMAL(5, 2))::VARCHAR
                WHEN kind = 'decimal(8,2)' AND regexp_full_match(raw, '[+-]?[0-9]+(\.[0-9][0-9]?)?')
                    THEN TRY_CAST(raw AS DECIMAL(8, 2))::VARCHAR
                WHEN kind = 'decimal(12,2)' AND regexp_full_match(raw, '[+-]?[0-9]+(\.[0-9][0-9]?)?')
                    THEN TRY_CAST(raw AS DECIMAL(12, 2))::VARCHAR
                WHEN kind = 'date' AND regexp_full_match(raw, '\d\d/\d\d/\d\d\d\d')
                    THEN strftime(try_strptime(raw, '%m/%d/%Y'), '%Y-%m-%d')
                WHEN kind = 'timestamp_ntz' AND regexp_full_match(raw, '\d\d/\d\d/\d\d\d\d \d\d:\d\d:\d\d')
                    THEN strftime(try_strptime(raw, '%m/%d/%Y %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                END AS canonical
            FROM unquoted
        )
        SELECT table_name, load_date, file_name, line_no, line_text, len(fields) - len(names) AS surplus,
               list(canonical ORDER BY place) AS v,
               arg_min(names[place], place) FILTER (raw IS NOT NULL AND canonical IS NULL) AS bad_column
        FROM typed GROUP BY table_name, load_date, file_name, line_no, line_text, surplus
    """


def file_records_sql(pattern: str, schema_file: str, *tables: str) -> str:
    return parsed_records_sql(
        f"SELECT '' AS table_name, '{pattern}' AS pattern, '{schema_file}' AS schema_file",
        *tables,
    )


DEVICE_RECORDS = f"""
    SELECT v[1]::BIGINT AS co_id, v[2]::BIGINT AS cd_seqno, v[3]::DATE AS cd_activ_date, v[4]::DATE AS cd_deactiv_date,
           v[5]::BIGINT AS port_id, v[6] AS cd_sm_num, v[7] AS cd_status, v[8]::TIMESTAMP AS upd_timestamp,
           v[9] AS cd_userlastmod, load_date, file_name
    FROM ({file_records_sql("DEVICES_*", "devices.json")})
"""

ACCOUNT_RECORDS = f"""
    SELECT v[1]::BIGINT AS customer_id, v[2]::BIGINT AS parent_id, v[3] AS account_name, v[4] AS segment_name,
           v[5]::DECIMAL(12, 2) AS credit_limit, v[6]::DATE AS opened_date, v[7] AS notes
    FROM ({file_records_sql("ACCOUNTS_*.csv", "accounts.json")})
"""

STAGED_RECORD_TEXTS = f"""
    SELECT table_name, array_to_string([coalesce(x, '<null>') FOR x IN v], '|') AS record_text, '{FIRST_RUN}' AS file_id
    FROM ({parsed_records_sql(MANIFEST)}) WHERE load_date = DATE '2022-03-04'
"""

STAGED_DEVICES = f"""
    SELECT {SOURCE_LIST}, '{SECOND_RUN}' AS file_id FROM ({DEVICE_RECORDS}) WHERE load_date = DATE '2022-03-04'
"""

DEVICE_HISTORY = f"""
    SELECT {SOURCE_LIST}, if(load_date = DATE '2022-03-03', '{SECOND_RUN}', '{FIRST_RUN}') AS file_id, load_date
    FROM ({DEVICE_RECORDS})
"""

REVISED_DEVICE_HISTORY = f"""
    SELECT {SOURCE_LIST}, '{FIRST_RUN}' AS file_id, load_date, NULL::DECIMAL(8, 2) AS cd_deposit FROM ({DEVICE_RECORDS})
    UNION ALL
    SELECT v[1]::BIGINT, v[2]::BIGINT, v[3]::DATE, v[4]::DATE, v[5]::BIGINT, v[6], v[8], v[9]::TIMESTAMP, v[10],
           '{THIRD_RUN}', load_date, v[7]::DECIMAL(8, 2)
    FROM ({file_records_sql("DEVICES_*", "devices_v2.json", "revised_extract_lines", "revised_schema_files")})
"""

QUARANTINE = f"""
    SELECT table_name, load_date, file_name, line_no, line_text,
           CASE WHEN surplus < 0 THEN 'short' WHEN surplus > 0 THEN 'long' ELSE 'malformed' END AS reason,
           if(surplus = 0, r.bad_column, NULL) AS bad_column
    FROM ({parsed_records_sql(MANIFEST)}) r WHERE surplus <> 0 OR r.bad_column IS NOT NULL
"""

LANDED_FILES = rf"""
    WITH files AS (
        SELECT load_date, file_name, count(*) FILTER (line_no > 1 AND regexp_matches(line_text, '\S')) AS n_records,
               max(line_text) FILTER (line_no = 1) AS header
        FROM extract_lines GROUP BY ALL
    )
    SELECT f.load_date, f.file_name, m.table_name, f.n_records,
           lower(f.header) = lower(array_to_string(json_extract_string(s.schema_json, '$.fields[*].name'), ','))
               AS header_ok
    FROM files f
    LEFT JOIN ({MANIFEST}) m ON f.file_name GLOB m.pattern
    LEFT JOIN schema_files s ON s.file_name = m.schema_file
    QUALIFY row_number() OVER (PARTITION BY f.load_date, f.file_name ORDER BY m.entry_no) = 1
"""

RESENT_RECORDS = rf"""
    WITH files AS ({LANDED_FILES}), records AS (
        SELECT load_date, file_name, row_number() OVER copies AS copy_no, rank() OVER copies AS file_no
        FROM extract_lines JOIN files USING (load_date, file_name)
        WHERE line_no > 1 AND regexp_matches(line_text, '\S')
        WINDOW copies AS (
            PARTITION BY line_text, coalesce(table_name, load_date || '/' || file_name) ORDER BY load_date, file_name
        )
    )
    SELECT load_date, file_name, table_name, count(*) FILTER (copy_no = 1) AS n_new,
           count(*) FILTER (copy_no > 1 AND file_no = 1) AS n_repeated, count(*) FILTER (file_no > 1) AS n_resent
    FROM files LEFT JOIN records USING (load_date, file_name) GROUP BY ALL
"""

LANDED_LINES = "SELECT load_date, file_name, line_no, line_text FROM extract_lines"

MIRROR_AFTER_DAILY_LOAD = upserted_mirror_sql(
    numbered_batch_sql(latest_per_device_sql(f"({STAGED_DEVICES})"), SECOND_RUN)
)

ORDER_OBJECTS = r"""
    SELECT CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END::JSON AS j
    FROM order_feed_lines WHERE regexp_matches(line_text, '\S')
"""


def _json_number_sql(json_expr: str, path: str, sql_type: str) -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if sql_type.startswith("DECIMAL") else ""
    )
    return f"if(json_type({json_expr}, '{path}') IN ({json_types}), TRY_CAST({json_expr} ->> '{path}' AS {sql_type}), NULL)"


ORDER_RECORDS = rf"""
    SELECT {_json_number_sql("j", "$.order_id", "BIGINT")} AS order_id, {_json_number_sql("j", "$.co_id", "BIGINT")} AS co_id,
           j ->> '$.order_type' AS order_type,
           if(regexp_full_match(j ->> '$.placed_at', '\d\d/\d\d/\d\d\d\d \d\d:\d\d:\d\d'),
              try_strptime(j ->> '$.placed_at', '%m/%d/%Y %H:%M:%S'), NULL) AS placed_at,
           j ->> '$.dealer.dealer_code' AS dealer_code, j ->> '$.dealer.channel' AS channel,
           if(json_type(j, '$.services') = 'ARRAY', json_array_length(j, '$.services'), NULL)::INTEGER AS n_services,
           j ->> '$.params.memo' AS memo
    FROM ({ORDER_OBJECTS})
"""

ORDER_SERVICES = f"""
    WITH orders AS (
        SELECT {_json_number_sql("j", "$.order_id", "BIGINT")} AS order_id, {_json_number_sql("j", "$.co_id", "BIGINT")} AS co_id,
               json_extract(j, '$.services[*]') AS services
        FROM ({ORDER_OBJECTS})
    ), items AS (
        SELECT order_id, co_id, generate_subscripts(services, 1) AS item_no, unnest(services) AS s
        FROM orders WHERE order_id IS NOT NULL
    )
    SELECT order_id, co_id, item_no::INTEGER AS item_no, s ->> '$.service_code' AS service_code,
           {_json_number_sql("s", "$.qty", "INTEGER")} AS qty, {_json_number_sql("s", "$.charge", "DECIMAL(8, 2)")} AS charge,
           '{FIRST_RUN}' AS file_id
    FROM items
"""
