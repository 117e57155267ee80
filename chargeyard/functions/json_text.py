"""Strict parsing of JSON from devices that may send truncated or malformed payloads.

Spark's JSON functions stop after the first value and ignore trailing content. To detect it without
a second parse, the text is wrapped in an envelope, ``{"SENTINEL":[TEXT,{"SENTINEL":1}]}``. The text
is a single value if the envelope parses cleanly with the sentinel as its second item. The sentinel
key is random, so a payload cannot close the envelope early and spoof the rest.
"""

import re
import secrets
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, json_tuple, lit, regexp_extract

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'damage')"""

# Validate the format first: a bare cast would accept "1d" as a number and "2026" as a timestamp.
_IS_NUMERIC = r"{value} RLIKE r'^[-+.0-9eE ]+$'"
_ISO_DATE = r"^(?!0000)\d\d\d\d-\d\d-\d\d"
_WITH_SECONDS = rf"r'{_ISO_DATE}[T ]\d\d:\d\d:'"
_WITHOUT_SECONDS = rf"r'({_ISO_DATE}([T ]\d\d:\d\d)?)(Z|[+-]\d\d(:?\d\d)?)?$'"

_SENTINEL = f"seal_{secrets.token_hex(6)}"

# Spark returns objects and arrays as JSON text and floats in Java's format, so either can be
# mistaken for a string. Such rows are reparsed with every scalar rewritten as a prefixed string.
_MAY_BE_NORMALIZED = r"""r'\n(?:[{\["]|-?[0-9]+\.[0-9]|0\n)'"""
_SCALAR = r"""r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][-+.0-9eE]*+|true|false)'"""

# Fields simple enough to validate by regex alone, and timestamps guaranteed to be valid.
_PLAIN_MEMBER = r'"\w{1,99}+": ?(?:-?(?:0|[1-9]\d{0,18}+)|"[\w .:/-]{0,999}+")'
_PLAIN_TIME = (
    r"(?!0000)\d{4}-(?!02-29|02-30|(?:0[2469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
    r"T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)

# SQL templates that cast a field's text to its column type. Invalid values become null.
_CONVERSIONS = {
    "string": """CASE WHEN {marked} IS NULL THEN {value}
        WHEN startswith({marked}, '_') THEN substr({marked}, 2) END""",
    # Adding 0 * value turns infinity into NaN and leaves finite values unchanged.
    "double": f"""CASE WHEN {_IS_NUMERIC}
        THEN nanvl(try_cast({{value}} AS double) + 0 * try_cast({{value}} AS double), NULL) END""",
    "int": f"""CASE WHEN {_IS_NUMERIC}
        THEN try_cast(try_cast({{value}} AS decimal(10,0)) AS int) END""",
    "bigint": f"""CASE WHEN {_IS_NUMERIC}
        THEN try_cast(try_cast({{value}} AS decimal(19,0)) AS bigint) END""",
    "boolean": "CASE lower({value}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    # The cast drops the time zone, but resolves it first, which dominates the conversion cost.
    "timestamp_ntz": f"""try_cast(
        CASE WHEN {{value}} RLIKE {_WITH_SECONDS} THEN replace({{value}}, '+00:00')
        ELSE regexp_extract({{value}}, {_WITHOUT_SECONDS}) END AS timestamp_ntz)""",
}


class JsonField(NamedTuple):
    """A top-level field of a JSON object and its output column."""

    name: str
    type: str
    alias: str | None = None

    @property
    def column(self) -> str:
        return self.alias or self.name


def _parse_envelope_sql(json_col: str, item_type: str) -> str:
    envelope = f"""concat('{{"{_SENTINEL}":[', {json_col}, ',{{"{_SENTINEL}":1}}]}}')"""
    return f"from_json({envelope}, '{_SENTINEL} array<{item_type}>, damage string', {_STRICT_JSON_OPTIONS})"


def _is_valid_envelope_sql(envelope: str, sentinel_check: str) -> str:
    items = f"{envelope}.{_SENTINEL}"
    return f"{envelope}.damage IS NULL AND size({items}) = 2 AND get({items}, 1){sentinel_check}"


def is_json_value(json_col: str) -> Column:
    """Return whether a column holds exactly one well-formed JSON value of any type; never null."""
    is_valid = _is_valid_envelope_sql(
        _parse_envelope_sql(json_col, "string"), f""" = '{{"{_SENTINEL}":1}}'"""
    )
    return expr(f"coalesce({is_valid}, false)")


def is_definitely_before(json_col: str, field_name: str, cutoff: datetime) -> Column:
    """Return whether ``with_members`` is certain to parse the field as before ``cutoff``.

    This regex check is much cheaper than parsing. It is never null, and is false for anything
    other than a flat object of simple fields.
    """
    key = f'"{re.escape(field_name)}"'
    other_field = f"(?!{key}){_PLAIN_MEMBER}"
    time_field = rf'{key}: ?"({_PLAIN_TIME})(?:\.\d{{1,6}})?(?:Z|\+00:00)?"'
    pattern = rf"^\{{(?:{other_field}, ?){{0,16}}{time_field}(?:, ?{other_field}){{0,16}}\}}\z"
    # A non-match leaves only the tilde, which sorts after every timestamp.
    sort_key = concat_ws("", regexp_extract(json_col, pattern, 1), lit("~"))
    return sort_key < cutoff.replace(tzinfo=None).isoformat(timespec="seconds")


def _with_marked_raw_values(
    df: DataFrame, json_col: str, field_names: Sequence[str]
) -> DataFrame:
    """Add the string fields' raw values, prefixed with ``_``, where any may be normalized."""
    values = ", ".join(f"_object.`{name}`" for name in field_names)
    marked_json = f"""if(concat_ws('\\n', '', {values}, '') RLIKE {_MAY_BE_NORMALIZED},
        regexp_replace({json_col}, {_SCALAR}, '"_$1$2"'), NULL)"""
    raw_values = json_tuple(expr(marked_json), *(f"_{name}" for name in field_names))
    return df.select(
        "*", raw_values.alias(*(f"_marked_{name}" for name in field_names))
    )


def with_members(
    df: DataFrame, json_col: str, fields: Sequence[JsonField], valid: str | None = None
) -> DataFrame:
    """Parse the JSON object in ``json_col`` and add one typed column per field.

    All fields are null unless the text is exactly one well-formed object; ``valid`` optionally
    names a boolean column that records whether it is. Integers round half away from zero.
    Timestamps keep their wall-clock time and drop the time zone suffix.
    """
    struct_ddl = ", ".join(
        [*(f"`{field.name}`: string" for field in fields), f"{_SENTINEL}: int"]
    )
    object_sql = f"if({_is_valid_envelope_sql('_json', f'.{_SENTINEL} = 1')}, _json.{_SENTINEL}[0], NULL)"
    output_exprs = [f"_object IS NOT NULL AS {valid}"] if valid else []
    for field in fields:
        conversion = _CONVERSIONS[field.type].format(
            value=f"_object.`{field.name}`", marked=f"`_marked_{field.name}`"
        )
        output_exprs.append(f"{conversion} AS `{field.column}`")
    # Use a generator so the JSON is parsed once. As a plain column, the parse would be inlined
    # into every filter that Catalyst pushes below it.
    parsed_df = df.selectExpr(
        "*",
        f"explode(array({_parse_envelope_sql(json_col, f'struct<{struct_ddl}>')})) AS _json",
    ).selectExpr("*", f"explode(array({object_sql})) AS _object")
    if string_fields := [field.name for field in fields if field.type == "string"]:
        parsed_df = _with_marked_raw_values(parsed_df, json_col, string_fields)
    return parsed_df.selectExpr(*(f"`{name}`" for name in df.columns), *output_exprs)
