"""DuckDB statements that state what the log jobs return, used as independent checks.

Each view is named after a landed table. ``PARSED_RECORDS`` is the common
parse step; job statements start from it.
"""

# One row per record, the six fields typed strictly, event time from ISO-8601 text.
PARSED_RECORDS = r"""
WITH raw AS (
  SELECT DISTINCT "partition", "offset", broker_ts, value FROM log_records
), dec AS (
  SELECT "partition", "offset", broker_ts,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS json_str
  FROM raw
), obj AS (
  SELECT *, CASE WHEN json_valid(json_str) AND json_type(json_str::JSON) = 'OBJECT'
                 THEN json_str::JSON END AS j
  FROM dec
), typed AS (
  SELECT "partition", "offset", broker_ts, json_str, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(j, '$.service') = 'VARCHAR' THEN json_extract_string(j, '$.service') END AS service,
    CASE WHEN json_type(j, '$.level') = 'VARCHAR' THEN json_extract_string(j, '$.level') END AS level,
    CASE WHEN json_type(j, '$.message') = 'VARCHAR' THEN json_extract_string(j, '$.message') END AS message,
    CASE WHEN json_type(j, '$.response_time_ms') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.response_time_ms')::VARCHAR AS INTEGER) END AS response_time_ms,
    CASE WHEN json_type(j, '$.status_code') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.status_code')::VARCHAR AS INTEGER) END AS status_code
  FROM obj
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
         THEN TRY_CAST(CASE WHEN regexp_matches("timestamp", '(Z|[+-]\d{2}:\d{2})$') THEN "timestamp"
                            ELSE "timestamp" || '+00:00' END AS TIMESTAMPTZ) END AS event_time
  FROM typed
)
"""


def with_parsed(body: str) -> str:
    """A statement over the ``parsed`` relation."""
    return PARSED_RECORDS + body


# Start of the epoch-aligned bucket of ``seconds`` holding a timestamp, and ISO text with a literal Z.
def bucket(col: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch({col}) / {seconds}) * {seconds})"


def iso_z(col: str) -> str:
    return f"strftime(({col}) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z'"


def utc_wall(sql: str, *columns: str) -> str:
    """The statement with its TIMESTAMPTZ ``columns`` as UTC wall-clock TIMESTAMPs.

    Spark returns timestamps as instants shown in the (UTC) session zone;
    this gives DuckDB's result the same form whatever its session zone.
    """
    repl = ", ".join(f'("{c}" AT TIME ZONE \'UTC\') AS "{c}"' for c in columns)
    return f"SELECT * REPLACE ({repl}) FROM (\n{sql}\n)"
