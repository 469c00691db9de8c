"""Shared SQL fragments for the DuckDB queries. Input timestamps are normalized to naive UTC."""

from fleetgauge.schema import READING_COLUMNS, SENSORS

READING = ", ".join(READING_COLUMNS)
KEYED = "host_id IS NOT NULL AND timestamp IS NOT NULL"
ANOMALOUS = "coalesce(cpu_load > 90 OR temp_c > 90, false)"
CAUSE = """CASE WHEN temp_c > 90 AND cpu_load > 90 THEN 'both'
    WHEN temp_c > 90 THEN 'overheating' ELSE 'overloaded' END"""
REGION = """CASE WHEN contains(host_id, 'IND') THEN 'India Lab'
    WHEN contains(host_id, 'us') THEN 'US Cloud'
    WHEN contains(host_id, 'DE') THEN 'Germany HPC' ELSE 'Other' END"""
RACK = "regexp_replace(host_id, '-[^-]*$', '')"
NEWEST_FIRST = (
    "timestamp DESC NULLS LAST, host_id, temp_c, cpu_load, voltage, power_watts"
)
KPI_AGGREGATES = f"""count(*) AS record_count, count(*) FILTER ({ANOMALOUS}) AS anomaly_count,
    avg(temp_c) AS avg_temp_c, avg(cpu_load) AS avg_cpu_load,
    coalesce(sum(power_watts), 0) / 1000 AS total_power_kw"""


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.\d+)?') THEN {expr}::DOUBLE END"
    )


def parse_strict_timestamp(expr: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build SQL that parses a timestamp, yielding NULL unless it round-trips to the same string."""
    parsed = f"try_strptime({expr}, '{fmt}')"
    is_exact = f"strftime({parsed}, '{fmt}') = {expr} AND year({parsed}) > 0"
    return f"CASE WHEN {is_exact} THEN {parsed} END"


def _json_object(expr: str) -> str:
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN {expr}::JSON END"


def _line_status(expr: str) -> str:
    return (
        f"CASE WHEN doc IS NOT NULL THEN 'parsed' "
        f"WHEN trim({expr}, ' ') = '' THEN 'blank' ELSE 'corrupt' END"
    )


def _json_field(key: str, sql_type: str) -> str:
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "INTEGER": "'BIGINT', 'UBIGINT'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    return (
        f"CASE WHEN json_type(doc, '$.{key}') IN ({json_types[sql_type]}) "
        f"THEN try_cast(doc ->> '{key}' AS {sql_type}) END"
    )


# Each of the following constants defines one or more CTEs; the last CTE shares the constant's name.

STORED = f"""stored AS (
    SELECT host_id, make_timestamp(epoch_us(timestamp)) AS timestamp,
        {", ".join(f"{finite(sensor)} AS {sensor}" for sensor in SENSORS)}, {REGION} AS region
    FROM server_metrics)"""

TEMPERATURES = f"""{STORED},
temperatures AS (
    SELECT host_id, timestamp, max(temp_c) AS temp_c
    FROM stored WHERE {KEYED} AND temp_c IS NOT NULL GROUP BY ALL)"""

LIVE = f"""live_fields AS (
    SELECT line_no, make_timestamp(epoch_us(received_at)) AS received_at, payload, doc,
        {_line_status("payload")} AS line_status,
        {_json_field("host_id", "VARCHAR")} AS host_id,
        {parse_strict_timestamp("(doc ->> 'timestamp')")} AS timestamp,
        ({_json_field("temp_c", "INTEGER")})::DOUBLE AS temp_c,
        ({_json_field("cpu_load", "INTEGER")})::DOUBLE AS cpu_load,
        {finite(_json_field("voltage", "DOUBLE"))} AS voltage,
        {finite(_json_field("power_watts", "DOUBLE"))} AS power_watts
    FROM (SELECT *, {_json_object("payload")} AS doc FROM live_lines)),
live AS MATERIALIZED (SELECT *, {REGION} AS region FROM live_fields)"""

NEW_SENSORS = f"""{LIVE},
undeclared AS MATERIALIZED (
    SELECT * FROM (SELECT line_no, doc, unnest(json_keys(doc)) AS key FROM live)
    WHERE regexp_full_match(key, '[a-z0-9_]+') AND key NOT IN {READING_COLUMNS}),
new_sensors AS (
    SELECT line_no, key, {finite("try_cast(doc ->> key AS DOUBLE)")} AS value FROM undeclared
    WHERE json_type(doc -> key) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"""

ARCHIVED = rf"""archive_fields AS MATERIALIZED (
    SELECT line_id, run_folder, {_line_status("line_text")} AS line_status,
        {_json_field("host_id", "VARCHAR")} AS host_id,
        {_json_field("timestamp", "BIGINT")} AS millis,
        CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(millis)
            WHEN regexp_full_match(doc ->> 'timestamp',
                '\d{{4}}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(try_cast(regexp_replace(
                replace(doc ->> 'timestamp', ',', '.'), '(T\d\d:\d\d)([Z+-])', '\1:00\2')
                AS TIMESTAMPTZ)))
        END AS timestamp,
        {", ".join(f"{finite(_json_field(sensor, 'DOUBLE'))} AS {sensor}" for sensor in SENSORS)}
    FROM (SELECT *, {_json_object("line_text")} AS doc FROM archive_lines)),
archived AS (
    SELECT line_id, run_folder, {READING} FROM archive_fields WHERE line_status = 'parsed')"""

INDIA_TIME = f"{parse_strict_timestamp('timestamp_ist')} - INTERVAL 330 MINUTE"
US_TIME = parse_strict_timestamp("time_utc", "%Y-%m-%dT%H:%M:%SZ")
GERMANY_TIME = "CASE WHEN epoch_time BETWEEN 0 AND 253402300799 THEN make_timestamp(epoch_time * 1000000) END"


def history(
    india_columns: str = "", us_columns: str = "", germany_columns: str = ""
) -> str:
    """Build the ``history`` CTE, a union of the feeds with optional extra columns from each."""
    return f"""history AS (
    SELECT 'india' AS feed, source_file, server_code AS host_id, {INDIA_TIME} AS timestamp,
        {finite(parse_decimal("temp_celsius"))} AS temp_c,
        {finite(parse_decimal("cpu_usage_percent"))} AS cpu_load,
        NULL::DOUBLE AS voltage, NULL::DOUBLE AS power_watts, {india_columns}
    FROM india_feed
    UNION ALL
    SELECT 'us', source_file, instance_id, {US_TIME},
        round((temp_fahrenheit::DOUBLE - 32) * 5 / 9, 1), {finite("load_fraction * 100")},
        {finite("voltage_v")}, NULL, {us_columns}
    FROM us_feed
    UNION ALL
    SELECT 'germany', source_file, node_name, {GERMANY_TIME},
        round(temp_kelvin::DOUBLE - 273.15::DOUBLE, 1), NULL, NULL, power_watts, {germany_columns}
    FROM germany_feed)"""


HISTORY = history()


def recent_window_cte(source_table: str) -> str:
    """Build the ``recent`` CTE, which selects the latest 2,000 readings for the dashboard."""
    return f"""recent AS (
    SELECT (row_number() OVER (ORDER BY {NEWEST_FIRST}))::INTEGER AS row_rank, {READING},
        {REGION} AS region
    FROM {source_table} QUALIFY row_rank <= 2000)"""


def expected_sink_comparison(source_table: str) -> str:
    """Build SQL for the metrics expected per sink and region when both sinks match the source."""
    return f"""SELECT unnest(['hot', 'archive']) AS sink, * FROM (
    SELECT {REGION} AS region, count(*) AS reading_count,
        count(*) FILTER ({ANOMALOUS}) AS anomaly_count, avg(temp_c) AS avg_temp_c,
        max(timestamp) AS newest_timestamp
    FROM {source_table} GROUP BY ALL)"""
