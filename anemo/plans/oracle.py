"""DuckDB SQL fragments that restate the payload parser, for cross-checks.

Each job with an exact answer has a DuckDB statement beside it, computed from
the raw tables with no Spark involved.  These fragments rebuild what the
Spark parser does: a payload is a JSON object or nothing; numbers must be
JSON numbers; the time must be text in one of the accepted forms.
"""

from __future__ import annotations

NUMERIC_JSON = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"


def _num(field: str, j: str = "j") -> str:
    return f"CASE WHEN json_type({j}, '$.{field}') IN {NUMERIC_JSON} THEN CAST({j}->>'$.{field}' AS DOUBLE) END"


def _str(field: str, j: str = "j") -> str:
    return f"CASE WHEN json_type({j}, '$.{field}') <> 'NULL' THEN {j}->>'$.{field}' END"


def _ts(j: str = "j") -> str:
    return f"CASE WHEN json_type({j}, '$.timestamp') = 'VARCHAR' THEN try_cast({j}->>'$.timestamp' AS TIMESTAMP) END"


TS_SQL = _ts()


def reading_fields(j: str = "j") -> str:
    """The r_* reading columns parsed from JSON object column ``j`` (or null)."""
    fields = [
        f"{_ts(j)} AS r_timestamp",
        f"{_str('deviceId', j)} AS r_deviceId",
        f"{_num('temperature', j)} AS r_temperature",
        f"{_num('humidity', j)} AS r_humidity",
        f"{_num('windspeed', j)} AS r_windspeed",
        f"{_str('winddirection', j)} AS r_winddirection",
        f"{_num('rpm', j)} AS r_rpm",
        f"{_num('angle', j)} AS r_angle",
        f"CAST({_ts(j)} AS DATE) AS r_date",
    ]
    return ",\n  ".join(fields)


def parsed_cte(table: str = "hub_records", payload: str = "value") -> str:
    """CTEs src, obj, parsed: the table plus r_* reading columns and r_date."""
    return f"""src AS (SELECT *, decode({payload}) AS txt, row_number() OVER () AS rid FROM {table}),
obj AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(try_cast(txt AS JSON)) = 'OBJECT'
                      THEN try_cast(txt AS JSON) END AS j FROM src),
parsed AS (SELECT *,
  {reading_fields('j')}
FROM obj)"""


def last_header_value(headers: str, keys: tuple[str, ...]) -> str:
    keylist = ", ".join(f"'{k}'" for k in keys)
    return f"(list_filter({headers}, lambda h: h.key IN ({keylist})))[-1].value"


def enqueued_millis(blob: str) -> str:
    u = f"CAST(('0x' || substring(hex({blob}), 3, 16)) AS UBIGINT)"
    signed = f"(CASE WHEN {u} >= 9223372036854775808 THEN CAST(CAST({u} AS HUGEINT) - 18446744073709551616 AS BIGINT) ELSE CAST({u} AS BIGINT) END)"
    return (
        f"(CASE WHEN octet_length({blob}) = 9 AND substring(hex({blob}), 1, 2) = '83' "
        f"AND {signed} BETWEEN -62135596800000 AND 253402300799999 THEN {signed} END)"
    )


def enqueued_time(headers: str = "headers") -> str:
    return f"epoch_ms({enqueued_millis(last_header_value(headers, ('iothub-enqueuedtime',)))})"


def floor_ms(ts: str) -> str:
    us = f"epoch_us({ts})"
    return f"(({us} - ((({us} % 1000) + 1000) % 1000)) // 1000)"


_IS_ARRAY = "json_valid(txt) AND json_type(try_cast(txt AS JSON)) = 'ARRAY'"

# CTEs src, arr, arr_el, single, els: one row per reading of every hub record, batches unpacked, its JSON object in j.
ELEMENTS_CTE = f"""src AS (SELECT topic, partition, "offset", "timestamp" AS hub_time, decode(value) AS txt FROM hub_records),
arr AS (SELECT * EXCLUDE (txt), CAST(txt AS JSON) AS a FROM src WHERE {_IS_ARRAY}),
arr_el AS (SELECT * EXCLUDE (a, i), CAST(i AS INTEGER) AS position, json_extract(a, '$[' || i || ']') AS e
           FROM (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS i FROM arr)),
single AS (SELECT * EXCLUDE (txt), 0 AS position,
                  CASE WHEN json_valid(txt) AND json_type(try_cast(txt AS JSON)) = 'OBJECT' THEN try_cast(txt AS JSON) END AS e
           FROM src WHERE txt IS NULL OR NOT ({_IS_ARRAY})),
els AS (SELECT * EXCLUDE (e), CASE WHEN json_type(e) = 'OBJECT' THEN e END AS j FROM arr_el
        UNION ALL SELECT * EXCLUDE (e), e AS j FROM single)"""
