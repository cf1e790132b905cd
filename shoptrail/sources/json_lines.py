"""Strict JSON Lines parsing, shared by the loads and their audits to keep them consistent."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    explode,
    expr,
    forall,
    from_json,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from shoptrail.schema import RAW_SCHEMA, REQUIRED_FIELDS, string_fields

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Values of the verdict column, in addition to "missing_<field>".
BLANK = "blank"
MALFORMED = "malformed"
KEPT = "kept"

IS_BLANK_SQL = r"raw_line NOT RLIKE r'\S'"

_JSON_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Parsed as strings, 3 and "3" are identical, so every JSON string is prefixed when types matter.
_STRING_PREFIX = "s"
_PREFIXED_LINE_SQL = (
    f"""regexp_replace(raw_line, r'{_JSON_STRING}', '"{_STRING_PREFIX}$1"')"""
)

# A random token that never occurs in the input, so no line can spoof a value tagged with it.
_SENTINEL = uuid.uuid4().hex
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Spark reformats numbers parsed as strings, except for integers and typical price formats.
_NON_CANONICAL_NUMBER = (
    r"[:,\[]\s*+(?=[-\d][-+.\deE]*+\s*+[,}\]])"
    r"(?!(?:0|-?[1-9]\d*+|-?\d{1,7}\.(?:0|\d?[1-9]))[\s,}\]])"
)
_UP_TO_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)({_JSON_NUMBER})'

# Patterns for common strings, quantities and prices, each mapped to a placeholder of the same type.
# A match either lies within one value, or the line is still malformed after the replacement.
_VALUE_PLACEHOLDERS = {
    r'": ?"\w[^"\\\x00-\x1f]*+': '":"x',
    r'"quantity": ?[1-9]\d?,': '"quantity":1,',
    r'"price": ?[1-9]\d*+\.\d++': '"price":1.0',
}


def _object_sql(json_sql: str, schema_ddl: str) -> str:
    """Build SQL to parse ``json_sql`` as ``schema_ddl``; null unless it is exactly one JSON object.

    The parser stops after the first value, so the input is wrapped in an array to detect trailing
    text. A line could close that array itself, but cannot forge the final sentinel element.
    """
    key = REQUIRED_FIELDS[0]
    options = ", ".join(f"'{name}', '{value}'" for name, value in STRICT_JSON.items())
    wrapped_sql = f"""concat('[', {json_sql}, ',{{"{key}":"{_SENTINEL}"}}]')"""
    array_sql = f"from_json({wrapped_sql}, 'array<{schema_ddl}>', map({options}))"
    unwrap_sql = (
        f"if(size(pair) = 2 AND get(pair, 1)['{key}'] = '{_SENTINEL}', pair[0], NULL)"
    )
    return f"transform(array({array_sql}), pair -> {unwrap_sql})[0]"


def record_sql() -> str:
    """Build SQL to parse the declared fields of ``raw_line`` as strings, keeping numbers verbatim.

    In the rare lines with a non-canonical number, numbers are quoted and tagged before parsing.
    """
    schema_ddl = RAW_SCHEMA.simpleString()
    quoted_sql = f"""regexp_replace(raw_line, r'{_UP_TO_NEXT_NUMBER}', '$1"<{_SENTINEL}$3{_SENTINEL}>"')"""
    unquoted_fields_sql = ", ".join(
        f"""'{name}', regexp_replace(marked.{name}, '"?<{_SENTINEL}|{_SENTINEL}>"?', '')"""
        for name in RAW_SCHEMA.names
    )
    verbatim_sql = f"transform(array({_object_sql(quoted_sql, schema_ddl)}), marked -> "
    verbatim_sql += f"if(marked IS NULL, NULL, named_struct({unquoted_fields_sql})))[0]"
    return f"if(raw_line RLIKE r'{_NON_CANONICAL_NUMBER}', {verbatim_sql}, {_object_sql('raw_line', schema_ddl)})"


def is_blank() -> Column:
    """Return whether ``raw_line`` is empty or only whitespace."""
    return expr(IS_BLANK_SQL)


def _with_parsed(lines: DataFrame, column_name: str, parsed: Column) -> DataFrame:
    # explode ensures each line is parsed once; every filter on a plain column would parse it again.
    return lines.withColumn(column_name, explode(array(parsed)))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse the declared fields of each ``raw_line`` into ``record`` and add a load ``verdict``.

    ``record`` is null unless the line is a JSON object. The verdict is the first that applies:
    blank, malformed, ``missing_<field>`` for each required field in order, kept.
    """
    record = col("record")
    verdict = when(record.isNull(), when(is_blank(), BLANK).otherwise(MALFORMED))
    for field in REQUIRED_FIELDS:
        verdict = verdict.when(record[field].isNull(), f"missing_{field}")
    parsed = _with_parsed(lines, "record", expr(record_sql()))
    return parsed.withColumn("verdict", verdict.otherwise(KEPT))


def parse_records(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the declared fields and the ``keep`` columns of each line that is a JSON object."""
    return (
        classify_lines(lines)
        .filter(col("record").isNotNull())
        .select("record.*", *keep)
    )


def line_outline() -> Column:
    """Return ``raw_line`` with common values replaced by placeholders, aliased as ``raw_line``.

    Keys, JSON types and validity are preserved. Most lines share their template with many
    others, so structural checks only need to parse the distinct templates.
    """
    template = col("raw_line")
    for pattern, placeholder in _VALUE_PLACEHOLDERS.items():
        template = regexp_replace(template, pattern, placeholder)
    return template.alias("raw_line")


def _json_type(prefixed_value: Column) -> Column:
    first_char = substring(prefixed_value, 1, 1)
    return (
        when(prefixed_value.isNull(), "null")
        .when(prefixed_value.startswith(_STRING_PREFIX), "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(prefixed_value.rlike(r"^-?\d+\z"), "integer")
        .otherwise("fraction")
    )


def _member_struct(prefixed_key: Column, prefixed_value: Column) -> Column:
    return struct(
        substr(prefixed_key, lit(2)).alias("field"),
        _json_type(prefixed_value).alias("json_type"),
        when(~prefixed_value.startswith(_STRING_PREFIX), prefixed_value).alias(
            "literal"
        ),
    )


def with_members(lines: DataFrame) -> DataFrame:
    """Add ``members``: every top-level key of the line, declared or not; null for non-objects.

    Each member has a ``field`` name, a ``json_type`` and, unless it is a string, its
    ``literal`` text. For duplicate keys, the last value is kept.
    """
    parsed = _with_parsed(
        lines, "members", expr(_object_sql(_PREFIXED_LINE_SQL, "map<string,string>"))
    )
    keys = map_keys("members")
    members = zip_with(keys, map_values("members"), _member_struct)
    deduplicated = F.filter(
        members, lambda _, i: array_position(reverse(keys), keys[i]) == size(keys) - i
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return parsed.withColumn(
        "members", when(has_duplicates, deduplicated).otherwise(members)
    )


def _value_if_json_type(prefixed_value: Column, *json_types: str) -> Column:
    return when(_json_type(prefixed_value).isin(*json_types), prefixed_value)


def _decode_string(prefixed_value: Column) -> Column:
    return substr(_value_if_json_type(prefixed_value, "string"), lit(2))


def _decode_string_array(prefixed_value: Column) -> Column:
    strings = transform(
        from_json(_value_if_json_type(prefixed_value, "array"), "array<string>"),
        _decode_string,
    )
    return when(forall(strings, isnotnull), strings)


TYPED_READERS = {
    "string": _decode_string,
    "int": lambda value: _value_if_json_type(value, "integer").try_cast("int"),
    "bigint": lambda value: _value_if_json_type(value, "integer").try_cast("bigint"),
    "double": lambda value: _value_if_json_type(value, "integer", "fraction").try_cast(
        "double"
    ),
    "boolean": lambda value: _value_if_json_type(value, "boolean").try_cast("boolean"),
    "array<string>": _decode_string_array,
}


def _parse_prefixed_members(prefixed_json: Column, keys: Sequence[str]) -> Column:
    return from_json(
        prefixed_json, StructType(string_fields(_STRING_PREFIX + key for key in keys))
    )


def with_typed_values(
    lines: DataFrame,
    column_name: str,
    field_specs: Mapping[str, tuple[Sequence[str], str]],
) -> DataFrame:
    """Add a struct column with one field per ``{field: (key path, SQL type)}`` entry.

    Missing values and JSON type mismatches, such as a quoted number, become null. For duplicate
    keys, the last value is kept. The struct is undefined for lines that are not JSON objects.
    """
    outer_keys = sorted({keys[0] for keys, _ in field_specs.values()})
    parsed = _with_parsed(
        lines,
        column_name,
        _parse_prefixed_members(expr(_PREFIXED_LINE_SQL), outer_keys),
    )
    fields = []
    for field, ((outer_key, *nested_keys), sql_type) in field_specs.items():
        value = col(column_name)[_STRING_PREFIX + outer_key]
        for key in nested_keys:
            value = _parse_prefixed_members(
                _value_if_json_type(value, "object"), [key]
            )[_STRING_PREFIX + key]
        fields.append(TYPED_READERS[sql_type](value).alias(field))
    return parsed.withColumn(column_name, struct(*fields))
