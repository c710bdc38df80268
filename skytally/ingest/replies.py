"""Validate weather API responses and flatten the valid ones into readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import strict_json
from skytally.functions.json_layout import FIRST_ELEMENT, JsonLayout, get_field
from skytally.schemas import MAX_NAME_LENGTH, READING

# Maps each reading column to its JSON path and expected type in the response body.
REPLY_FIELDS = {
    "city": ("name", "string"),
    "country": ("sys.country", "string"),
    "latitude": ("coord.lat", "double"),
    "longitude": ("coord.lon", "double"),
    "temperature": ("main.temp", "double"),
    "feels_like": ("main.feels_like", "double"),
    "humidity": ("main.humidity", "int"),
    "pressure": ("main.pressure", "int"),
    "wind_speed": ("wind.speed", "double"),
    "wind_direction": ("wind.deg", "int"),
    "description": ("weather[0].description", "string"),
    "visibility": ("visibility", "int"),
    "is_daytime": ("sys.sunrise", "double"),
}
LAYOUT = JsonLayout(REPLY_FIELDS)

OK = "ok"

_PATHS = [path for path, _ in REPLY_FIELDS.values()]
_PARENTS = sorted({path.rpartition(".")[0] for path in _PATHS} - {""})


def _with_variant_reply(expression: str) -> str:
    """Bind `_untyped` in `expression` to the body parsed with variant fields, which are SQL NULL only if absent."""
    return strict_json.let(
        "_untyped", LAYOUT.parsed("body", lambda _: "variant"), expression
    )


def _is_invalid_parent(parent: str) -> str:
    """Return a SQL predicate: `parent` is present but is not the expected object, or array starting with an object."""
    key = parent.removesuffix(FIRST_ELEMENT)
    is_object = f"_untyped.{key} IS NOT NULL"
    if key != parent:
        is_object = (
            strict_json.json_type(strict_json.type_tag(f"get(_untyped.{key}, 0)"))
            + " = 'object'"
        )
    return f"(NOT ({is_object}) AND array_contains(json_object_keys(body), '{key}'))"


def _outcome_expr() -> str:
    is_complete = " AND ".join(
        f"_values.{column} IS NOT NULL" for column in REPLY_FIELDS
    )
    invalid_conditions = [
        f"(_values.{column} IS NULL AND {get_field('_untyped', path)} IS NOT NULL)"
        for column, (path, _) in REPLY_FIELDS.items()
    ] + [_is_invalid_parent(parent) for parent in _PARENTS]
    return f"""CASE
        WHEN status_code IS NULL THEN 'transport_error'
        WHEN status_code != 200 THEN 'http_error'
        WHEN _values IS NULL THEN if({strict_json.is_valid_json("body")}, 'missing_name', 'bad_json')
        WHEN _values.city IS NULL AND NOT array_contains(json_object_keys(body), 'name') THEN 'missing_name'
        WHEN greatest(length(_values.city), length(_values.country)) > {MAX_NAME_LENGTH} THEN 'invalid'
        WHEN {is_complete} THEN '{OK}'
        WHEN {_with_variant_reply(" OR ".join(invalid_conditions))} THEN 'invalid'
        ELSE '{OK}' END"""


def screen(responses: DataFrame) -> DataFrame:
    """Validate each response, adding its `outcome` and, if "ok", a `delivered` struct with null for absent fields.

    The outcome is the first match among "transport_error", "http_error" (any status other than 200),
    "bad_json", "missing_name", "invalid" (a field or its parent is null, mistyped or too long) and "ok".

    Complete responses are parsed once. Only those with a missing value are parsed again, as variants, to distinguish
    an absent field, which gets its default, from a null or mistyped one, which invalidates the response.
    """
    return (
        LAYOUT.with_values(responses, "if(status_code = 200, body, NULL)", "_values")
        .selectExpr("*", f"{strict_json.once(_outcome_expr())} AS outcome")
        .selectExpr(
            "* EXCEPT (_values)", f"if(outcome = '{OK}', _values, NULL) AS delivered"
        )
    )


def reading_columns() -> list[Column]:
    """Return the 13 reading columns for the output of `screen`, defaulting absent fields to '', 0 or false.

    `is_daytime` only indicates that the response has a sunrise time, so it is also true at night.
    """
    exprs = {column: f"delivered.{column}" for column in READING} | {
        "is_daytime": "delivered.is_daytime > 0"
    }
    return [
        F.expr(
            f"{strict_json.coalesce_default(exprs[column], READING[column])} AS {column}"
        )
        for column in READING
    ]


def classify_outcomes(responses: DataFrame) -> DataFrame:
    """Return the outcome of each request, deduplicating redelivered responses."""
    return (
        screen(responses)
        .select("request_id", "city", "status_code", "outcome")
        .distinct()
    )


def flatten(responses: DataFrame) -> DataFrame:
    """Return the reading for each accepted request, with its fetch time as `created_at` and its trace id."""
    accepted = screen(responses).filter(F.col("outcome") == OK)
    created_at = F.col("fetched_at").alias("created_at")
    return accepted.select(
        "request_id", *reading_columns(), created_at, "trace_id"
    ).distinct()


def extract_resolved_names(responses: DataFrame) -> DataFrame:
    """Return the requested `city` and resolved `name` of each HTTP 200 response with a name, ignoring other fields."""
    parsed = LAYOUT.with_values(
        responses.filter("status_code = 200"), "body", "_values", ["city"]
    )
    return parsed.selectExpr("city", "_values.city AS name").filter("name IS NOT NULL")


def compute_field_coverage(responses: DataFrame) -> DataFrame:
    """For each field, count the HTTP 200 responses in which it is present, null, or absent (and so defaulted)."""
    # Encode each field's state as one character to keep rows narrow while deduplicating redeliveries.
    state_codes = ", ".join(
        f"CASE WHEN {field} IS NULL THEN 'a' WHEN is_variant_null({field}) THEN 'n' ELSE 'p' END"
        for field in (get_field("_untyped", path) for path in _PATHS)
    )
    encoded_states = F.expr(
        _with_variant_reply(f"if(_untyped IS NULL, '', concat({state_codes}))")
    )
    strict_json.allow_duplicate_keys(responses.sparkSession)
    states = (
        responses.filter("status_code = 200")
        .select("request_id", encoded_states.alias("states"))
        .distinct()
    )

    def build_count_exprs(position: int) -> str:
        return ", ".join(
            f"coalesce(sum(if(substr(states, {position}, 1) = '{state[0]}', count, 0)), 0) AS n_{state}"
            for state in ("present", "null", "absent")
        )

    fields = ", ".join(
        f"struct('{path}' AS field_path, {build_count_exprs(n)})"
        for n, path in enumerate(_PATHS, start=1)
    )
    return (
        states.groupBy("states")
        .count()
        .selectExpr(f"array({fields}) AS fields")
        .selectExpr("inline(fields)")
    )
