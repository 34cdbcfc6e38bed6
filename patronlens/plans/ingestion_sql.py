"""DuckDB reference SQL for the ``ingestion`` queries."""

from patronlens.plans.shared_sql import format_each
from patronlens.schema import CUSTOMER_SCHEMA

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_NUMERIC_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}
_COLUMNS = [
    (f"fields[{position}]", field.name, field.dataType.simpleString())
    for position, field in enumerate(CUSTOMER_SCHEMA, 1)
]

_SPLIT_LINES = f"""
SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{28}}') THEN
    [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
     FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] END AS fields
FROM (SELECT DISTINCT * FROM export_lines)"""

_NUMERIC_FIELDS_VALID = " AND ".join(
    f"({field_expr} = '' OR regexp_full_match({field_expr}, '{_NUMERIC_PATTERNS[data_type]}')"
    f" AND coalesce(isfinite(try_cast({field_expr} AS {data_type})::DOUBLE), false))"
    for field_expr, _, data_type in _COLUMNS
    if data_type in _NUMERIC_PATTERNS
)

LINES_WITH_STATUS = f"""
SELECT *, CASE WHEN line_no = 1 OR coalesce(line, '') = '' THEN 'skipped'
               WHEN fields IS NULL THEN 'bad_shape'
               WHEN fields[1] <> '' AND {_NUMERIC_FIELDS_VALID} THEN 'good'
               ELSE 'bad_value' END AS status
FROM ({_SPLIT_LINES})"""

_TYPED_FIELDS = ", ".join(
    f"try_cast(nullif({field_expr}, '') AS {data_type}) AS {name}"
    for field_expr, name, data_type in _COLUMNS
)

TYPED_EXPORT_RECORDS = f"SELECT file_name, line_no, {_TYPED_FIELDS} FROM ({LINES_WITH_STATUS}) WHERE status = 'good'"

EXPORT_FIELD_TYPES = rf"""
WITH cells AS (SELECT line_no, unnest(fields) AS text, generate_subscripts(fields, 1) AS field_no
               FROM ({_SPLIT_LINES})),
names AS (SELECT field_no, first(text ORDER BY n DESC, text) AS column_name
          FROM (SELECT field_no, text, count(*) AS n FROM cells WHERE line_no = 1 GROUP BY ALL) GROUP BY ALL),
kinds AS (SELECT *, CASE WHEN text = '' THEN 'empty'
                         WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer'
                         WHEN regexp_full_match(text, '-?[0-9]+\.[0-9]+') THEN 'decimal'
                         ELSE 'other' END AS kind
          FROM cells WHERE line_no <> 1)
SELECT field_no::INT AS field_no, column_name,
       CASE WHEN bool_or(kind = 'other') OR count(*) FILTER (kind <> 'empty') = 0 THEN 'string'
            WHEN bool_or(kind = 'decimal' OR kind = 'integer' AND try_cast(text AS BIGINT) IS NULL) THEN 'double'
            WHEN bool_or(kind = 'integer' AND try_cast(text AS INT) IS NULL) THEN 'bigint'
            ELSE 'int' END AS inferred_type,
       {format_each("count(*) FILTER (kind = '{0}') AS n_{0}", ["empty", "integer", "decimal", "other"])}
FROM range(1, 30) places (field_no) LEFT JOIN names USING (field_no) LEFT JOIN kinds USING (field_no)
GROUP BY field_no, column_name"""

MERGED_CUSTOMERS = """
SELECT * EXCLUDE (updated_at, received_at)
FROM (FROM campaign_customers UNION ALL BY NAME FROM customer_updates WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1"""
