"""Strict parsing of JSON text that may be truncated, mistyped or malformed.

`from_json` alone is too permissive: it ignores anything after the first value and coerces any value to
a string column. To avoid this, the text is parsed as the first element of an array whose second element
is a sentinel, which stays in that position only if the text is exactly one value. Strings are read as
variants, which preserve the JSON type and distinguish a JSON null from a missing key. For duplicate keys
the last value wins; for numbers and booleans, the last value of the correct type wins.

Callers generate one expression per field, so the helpers take and return SQL strings. The generated SQL
requires a session configured with `allow_duplicate_keys`.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_PARSE_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Randomly generated so that it cannot collide with a key in the input.
_SENTINEL_KEY = f"_{uuid4().hex}"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate object keys in variants, as JSON does. Spark only supports this as a session-wide setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_with_sentinel(json_expr: str, element_type: str) -> str:
    return f"""from_json(concat('[', {json_expr}, ',{{"{_SENTINEL_KEY}":true}}]'), 'array<{element_type}>', {_PARSE_OPTIONS})"""


def field_type(sql_type: str) -> str:
    """Return the type to pass to `parse_object` for a field of `sql_type`. Use `field_value` to read the result."""
    return "variant" if sql_type == "string" else sql_type


def field_value(field: str, sql_type: str) -> str:
    """Extract the value of a field that was parsed as `field_type(sql_type)`."""
    return variant_to_string(field) if sql_type == "string" else field


def once(expression: str) -> str:
    """Wrap an expensive `expression` in a generator so that Spark does not re-evaluate it in every downstream filter."""
    return f"explode(array({expression}))"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`. The value is evaluated once, and only if this expression is reached."""
    return f"transform(array({value}), {name} -> {body})[0]"


def parse_object(
    json_expr: str, fields: Sequence[str], leaf_paths: Sequence[str] | None = None
) -> str:
    """Parse `json_expr` into a struct of the given "name type" fields; null unless it is exactly one JSON object.

    A mistyped field becomes null without affecting the others. `from_json` can mistake a syntax error inside a
    field for a type mismatch, so input that yields any null is validated again. If any fields are structs,
    `leaf_paths` must also list the dotted paths of all their members.
    """
    parsed = _parse_with_sentinel(
        json_expr, f"struct<{', '.join([*fields, f'{_SENTINEL_KEY} boolean'])}>"
    )
    leaf_paths = (
        [field.split()[0] for field in fields] if leaf_paths is None else leaf_paths
    )
    all_non_null = (
        " AND ".join(f"get(_parsed, 0).{path} IS NOT NULL" for path in leaf_paths)
        or "true"
    )
    return _first_element(
        parsed,
        f"get(_parsed, 1).{_SENTINEL_KEY} AND ({all_non_null} OR {is_valid_json(json_expr)})",
    )


def with_parsed_object(
    df: DataFrame, json_expr: str, fields: Sequence[str], alias: str
) -> DataFrame:
    """Parse `json_expr` with `parse_object` and add the result as the column `alias`."""
    allow_duplicate_keys(df.sparkSession)
    return df.selectExpr("*", f"{once(parse_object(json_expr, fields))} AS {alias}")


def parse_variant_map(json_expr: str) -> str:
    """Parse `json_expr` into a map of keys to variants; null unless it is exactly one JSON object."""
    parsed = _parse_with_sentinel(json_expr, "map<string, variant>")
    raw_map = _first_element(
        parsed, f"map_contains_key(get(_parsed, 1), '{_SENTINEL_KEY}')"
    )
    is_last_occurrence = (
        "array_position(_backwards, _member.key) = size(_backwards) - _at"
    )
    deduplicated_map = f"map_from_entries(filter(map_entries(_all), (_member, _at) -> {is_last_occurrence}))"
    result_map = f"if(size(array_distinct(_backwards)) = size(_backwards), _all, {deduplicated_map})"
    return let(
        "_all", raw_map, let("_backwards", "reverse(map_keys(_all))", result_map)
    )


def _first_element(parsed: str, is_valid: str) -> str:
    return let(
        "_parsed", parsed, f"if(size(_parsed) = 2 AND {is_valid}, _parsed[0], NULL)"
    )


def extract_key(json_expr: str, key: str, sql_type: str) -> str:
    """Extract the top-level `key` from the JSON object in `json_expr`; null if it is missing or not of `sql_type`.

    Intended for ad hoc SQL. Each lookup reparses the text, so jobs should use `parse_object` instead.
    """
    typed_value = variant_to_integer("_value")
    if sql_type != "bigint":
        expected_type = "number" if sql_type == "double" else sql_type
        typed_value = f"if({json_type(type_tag('_value'))} = '{expected_type}', try_cast(_value AS {sql_type}), NULL)"
    return let("_value", f"{parse_variant_map(json_expr)}[{key}]", typed_value)


def is_valid_json(json_expr: str) -> str:
    """Check whether `json_expr` is exactly one JSON value of any type. Never null."""
    return f"""(slice({_parse_with_sentinel(json_expr, "string")}, 2, 2) <=> array('{{"{_SENTINEL_KEY}":true}}'))"""


def variant_to_string(variant: str) -> str:
    """Extract a JSON string from a variant. Other types yield null, because only strings can be cast to binary."""
    return f"cast(try_cast({variant} AS binary) AS string)"


def get_variant_field(variant: str, path: str) -> str:
    """Extract the nested variant at the dotted `path`, or null if it does not exist."""
    return f"try_variant_get({variant}, '$.{path}')"


def variant_to_integer(variant: str) -> str:
    """Extract a JSON integer from a variant. Quoted numbers, fractions and all other values yield null."""
    return f"if(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS bigint), NULL)"


def type_tag(variant: str) -> str:
    """Return a short tag for a variant's type that is cheap to group by. `json_type` maps it to the full name."""
    return f"left(schema_of_variant({variant}), 3)"


def json_type(tag: str) -> str:
    """Map a `type_tag` to its JSON type name."""
    type_names = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    branches = " ".join(
        f"WHEN '{key}' THEN '{name}'" for key, name in type_names.items()
    )
    return f"CASE {tag} {branches} ELSE 'number' END"


def coalesce_default(value: str, sql_type: str) -> str:
    """Replace a null `value` with the default for its type: '', 0 or false."""
    default = {"string": "''", "boolean": "false"}.get(
        sql_type, f"cast(0 AS {sql_type})"
    )
    return f"coalesce({value}, {default})"
