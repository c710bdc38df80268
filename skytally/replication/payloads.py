"""Encode, decode and validate replica payloads, each of which stores an operational row as a flat JSON object."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import strict_json
from skytally.functions.json_layout import JsonLayout
from skytally.functions.rules import violated_rules
from skytally.functions.times import parse_iso_timestamp
from skytally.schemas import OBSERVATIONS

# JSON does not distinguish integer widths and has no timestamp type.
_JSON_TYPES = {"int": "bigint", "timestamp_ntz": "string"}
PAYLOAD = {
    column: _JSON_TYPES.get(sql_type, sql_type)
    for column, sql_type in OBSERVATIONS.items()
}
LAYOUT = JsonLayout(
    {column: (column, sql_type) for column, sql_type in PAYLOAD.items()}
)

_NULLABLE_FIELDS = ("created_at", "trace_id")

_JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def encode(columns: Sequence[str]) -> Column:
    """Serialise the columns as a JSON object, preserving nulls and microsecond precision."""
    return F.to_json(F.struct(*columns), _JSON_WRITE_OPTIONS)


def decode(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the `keep` columns, source id, payload and all parsed fields. Missing or mistyped fields are null."""
    return LAYOUT.with_values(records, "payload", "_values").select(
        *keep, "source_id", "payload", "_values.*"
    )


def extract(
    records: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns and payload `fields` for reports. Null or invalid values default to '', 0 or false."""
    field_exprs = (
        f"{strict_json.coalesce_default(f'_values.{field}', PAYLOAD[field])} AS {field}"
        for field in fields
    )
    return LAYOUT.with_values(records, "payload", "_values", fields).selectExpr(
        *keep, *field_exprs
    )


def may_contain(text: str) -> Column:
    """Return a prefilter that is false only if no string in the payload can contain `text`, so parsing can be skipped.

    Payloads with a backslash always pass, since escape sequences could encode the text.
    """
    payload = F.col("payload")
    return payload.contains(text) | payload.contains("\\") if text else F.lit(True)


def with_is_object(records: DataFrame) -> DataFrame:
    """Add `is_object`, which is true if the payload is a single valid JSON object, regardless of its keys."""
    return records.withColumn(
        "is_object", F.expr(strict_json.parse_object("payload", [])).isNotNull()
    )


def validate(records: DataFrame) -> DataFrame:
    """Add the typed payload fields, `reason` (null for a valid record) and `bad_fields`.

    A valid payload is a JSON object with all sixteen keys, correctly typed values, a valid timestamp, and nulls
    only in fields that are nullable in the operational table. Otherwise `reason` is "no_object" or "bad_fields".
    """
    rules = {field: f"{field} IS NULL" for field in PAYLOAD}
    rules |= {
        field: f"{field} IS NULL AND NOT {field}_is_null" for field in _NULLABLE_FIELDS
    }
    # Give the fields their final names before applying the rules. Each of the sixteen fields aliased afterwards
    # would double the number of constraints that the optimiser infers from the rules.
    return (
        LAYOUT.with_values(records, "payload", "_values", nullable=_NULLABLE_FIELDS)
        .selectExpr(*records.columns, "_values.*", "_values IS NULL AS _is_no_object")
        .withColumn("created_at", F.explode(F.array(parse_iso_timestamp("created_at"))))
        .withColumn("_bad", violated_rules(rules))
        .selectExpr(
            *records.columns,
            *PAYLOAD,
            "CASE WHEN _is_no_object THEN 'no_object' WHEN _bad != '' THEN 'bad_fields' END AS reason",
            "if(_is_no_object, '', _bad) AS bad_fields",
        )
    )
