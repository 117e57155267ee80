"""DuckDB SQL reference implementations of the queries, written for clarity rather than scale.

A SQL file can reference input tables and other SQL files by name. A ``-- with a as b`` directive
resolves references to ``a`` as ``b`` in that file and all of its dependencies.
"""

import re
from pathlib import Path

_JSON_FIELD_PATTERN = re.compile(r"\{(\w+) (\w+)\.(\w+)\}")
_TABLE_OVERRIDE_PATTERN = re.compile(r"^-- with (\w+) as (\w+)$", re.MULTILINE)
_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")

# ``{type column.field}`` extracts a field from a JSON column; ``%s`` is the field's string value.
_CONVERSIONS = {
    "text": "%s",
    "double": "CASE WHEN isfinite(TRY_CAST(%s AS DOUBLE)) THEN TRY_CAST(%s AS DOUBLE) END",
    "int": "TRY_CAST(round(TRY_CAST(%s AS DECIMAL(38, 18))) AS INTEGER)",
    "bigint": "TRY_CAST(round(TRY_CAST(%s AS DECIMAL(38, 18))) AS BIGINT)",
    "boolean": "CASE lower(%s) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "time": r"TRY_CAST(regexp_extract(%s, '^\d{4}-\d\d-\d\d([T ][\d:.]+)?') AS TIMESTAMP)",
}


def _render_json_field(match: re.Match) -> str:
    data_type, column, field = match.groups()
    is_scalar = f"json_type({column}, '$.{field}') NOT IN ('OBJECT', 'ARRAY')"
    extract_expr = (
        f"CASE WHEN {is_scalar} THEN json_extract_string({column}, '$.{field}') END"
    )
    return _CONVERSIONS[data_type].replace("%s", extract_expr)


def _compose_statement(name: str, sql_by_name: dict[str, str]) -> str:
    """Build the named statement, prepending its dependencies as common table expressions."""
    overrides = dict(_TABLE_OVERRIDE_PATTERN.findall(sql_by_name[name]))
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for source in _SOURCE_TABLE_PATTERN.findall(sql):
            if source in sql_by_name and source not in ctes:
                body = sql_by_name[overrides.get(source, source)]
                add_dependencies(body)
                ctes[source] = f"{source} AS MATERIALIZED (\n{body})"

    add_dependencies(sql_by_name[name])
    if not ctes:
        return sql_by_name[name]
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{sql_by_name[name]})"
    )


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a complete statement per ``.sql`` file in this package and ``extra_dirs``, by name."""
    sql_by_name = {
        path.stem: _JSON_FIELD_PATTERN.sub(_render_json_field, path.read_text())
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in sorted(directory.glob("*.sql"))
    }
    return {name: _compose_statement(name, sql_by_name) for name in sql_by_name}
