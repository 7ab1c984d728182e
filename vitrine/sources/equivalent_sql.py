"""DuckDB SQL stating what decoding topic records and sorting out faulty log lines return."""

from vitrine.schema import EVENT_SCHEMA, STREAM_EVENT_SCHEMA


def strict_field(name: str, kind: str, doc: str = "j") -> str:
    """One JSON field read with its declared type; any other JSON type gives null."""
    path = f"'$.{name}'"
    if kind == "string":
        return f"CASE WHEN json_type({doc}, {path}) = 'VARCHAR' THEN {doc} ->> {path} END AS {name}"
    if kind == "double":
        return (f"CASE WHEN json_type({doc}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN CAST({doc} ->> {path} AS DOUBLE) END AS {name}")
    target = "INTEGER" if kind == "int" else "BIGINT"
    return (f"CASE WHEN json_type({doc}, {path}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST({doc} ->> {path} AS {target}) END AS {name}")


STREAM_FIELDS = ", ".join(strict_field(f.name, f.dataType.simpleString())
                          for f in STREAM_EVENT_SCHEMA.fields)

# Non-null record values parsed as UTF-8 JSON; rows without an event time dropped.
DECODE_JSON_EVENTS_SQL = f"""
SELECT *, epoch_ms(event_time) AS ts FROM (
  SELECT {STREAM_FIELDS} FROM (
    SELECT CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j
    FROM topic_records WHERE value IS NOT NULL))
WHERE event_time IS NOT NULL
"""

_FIELD_KINDS = {field.name: field.dataType.simpleString() for field in EVENT_SCHEMA}
_JSON_TYPES = {"string": "'VARCHAR'", "double": "'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE'", "int": "'BIGINT', 'UBIGINT'",
               "bigint": "'BIGINT', 'UBIGINT'"}


def _fault_sql(name: str, kind: str) -> str:
    """Faulty lines by one field, from parsed lines ``p`` with their object in ``j``."""
    found = f"json_type(j, '$.{name}')"
    fits = f"TRY_CAST(j ->> '$.{name}' AS {kind}) IS NOT NULL" if kind in ("int", "bigint") else "true"
    missing = f"WHEN COALESCE({found}, 'NULL') = 'NULL' THEN " + (
        "'missing'" if name in ("event_id", "event_type", "event_time") else "NULL")
    return (f"SELECT dt, file_name, line_no, '{name}' AS field, CASE {missing} "
            f"WHEN {found} NOT IN ({_JSON_TYPES[kind]}) OR NOT {fits} THEN 'wrong_type' END AS fault, line FROM p WHERE whole")


FAULTY_LINES_SQL = f"""
WITH p AS (
  SELECT *, COALESCE(json_type(j), '') = 'OBJECT' AS whole FROM (
    SELECT dt, file_name, line_no, line, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS j FROM log_lines
    WHERE NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.') AND trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> '')),
f AS (SELECT dt, file_name, line_no, '*' AS field, 'malformed' AS fault, line FROM p WHERE NOT whole
      UNION ALL {' UNION ALL '.join(_fault_sql(*one) for one in _FIELD_KINDS.items())})
SELECT dt, file_name, CAST(line_no AS BIGINT) AS line_no, field, fault,
       bool_or(field IN ('*', 'event_id', 'event_type', 'event_time')) OVER (PARTITION BY dt, file_name, line_no) AS discarded, line
FROM f WHERE fault IS NOT NULL
"""
