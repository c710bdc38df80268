"""Compare strict JSON parsing against Python's `json` module on generated and deliberately corrupted input."""

import json
import re
from datetime import datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from skytally.ingest.replies import REPLY_FIELDS, classify_outcomes, flatten
from skytally.replication import audit, payloads
from skytally.reports.views import register_json_functions
from skytally.schemas import OBSERVATIONS
from tests.compare import assert_rows_equal
from tests.rows import (
    at,
    make_df,
    make_observation,
    make_replica_record,
    reply,
    response,
    to_json,
    trace,
)

few_large_examples = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -7,
    2**31,
    2**63 - 1,
    2**63,
    1.0,
    1e-7,
    1e300,
    "",
    "7",
    "NaN",
    'a"\\\n🌊',
    "x" * 256,
]
EDGE_CASE_VALUES += [
    [],
    {},
    [None],
    [[]],
    [{}, 1],
    [{"description": None}],
    {"temp": "7"},
    {"name": {"name": "inner"}},
]

MIXED_WEATHER = [
    {"id": 801, "description": "few clouds", "icon": "02d"},
    {"id": 701, "description": "mist"},
]


def mutate_document(document, random):
    """Replace or remove one random value at any depth of a parsed document, in place, and return the document."""
    key = random.choice(
        list(document) if isinstance(document, dict) else range(len(document))
    )
    if (
        document[key]
        and isinstance(document[key], dict | list)
        and random.random() < 0.7
    ):
        mutate_document(document[key], random)
    elif random.random() < 0.3:
        del document[key]
    else:
        document[key] = random.choice(EDGE_CASE_VALUES)
    return document


def serialize_with_random_format(document, random):
    format_options = random.choice(
        [{"separators": (",", ":")}] * 3 + [{}, {"indent": 1}]
    )
    return json.dumps(document, ensure_ascii=False, **format_options)


def add_duplicate_keys(text, key, count, random):
    """Insert `count` members named `key` into the JSON text at a random position and depth."""
    position = random.choice([match.start() for match in re.finditer(',"|}', text)])
    members = "".join(
        f",{to_json({key: random.choice(EDGE_CASE_VALUES)})[1:-1]}"
        for _ in range(count)
    )
    return text[:position] + members + text[position:]


def maybe_corrupt(text, random):
    document = json.loads(text)
    text = serialize_with_random_format(
        mutate_document(document, random) if random.random() < 0.6 else document, random
    )
    offset = random.randrange(len(text))
    variants = [
        text[:offset],
        text[offset:],
        text[:offset] + text[offset + 1 :],
        f"{text},{text}",
        f"{text},{text}]",
        f"[{text}]",
    ]
    variants += [text[:offset] + char + text[offset:] for char in '0-.e,"\\\t}']
    variants += [
        add_duplicate_keys(text, "other", count, random)
        for count in (1, 1, 1, 2, 2, 3, 20)
    ]
    return random.choice(variants) if random.random() < 0.5 else text


def has_type(value, sql_type):
    if sql_type in ("int", "bigint"):
        bound = 2**31 if sql_type == "int" else 2**63
        return type(value) is int and -bound <= value < bound
    return (
        type(value)
        in {"double": (int, float), "string": (str,), "boolean": (bool,)}[sql_type]
    )


def is_valid_field(document, path, sql_type):
    for segment in path.replace("[0]", ".0").split("."):
        if segment == "0":
            if not isinstance(document, list) or not document:
                return False
            document = document[0]
        elif not isinstance(document, dict):
            return False
        elif segment not in document:
            return True
        else:
            document = document[segment]
    return has_type(document, sql_type) and (
        path not in ("name", "sys.country") or len(document) <= 255
    )


def expected_outcome(body):
    try:
        document = json.loads(body)
    except ValueError:
        return "bad_json"
    if not isinstance(document, dict) or "name" not in document:
        return "missing_name"
    return (
        "ok"
        if all(is_valid_field(document, *field) for field in REPLY_FIELDS.values())
        else "invalid"
    )


def expected_fields(payload):
    try:
        document = json.loads(payload)
    except ValueError:
        document = None
    document = document if isinstance(document, dict) else {}
    return [
        (
            (float(document[name]) if sql_type == "double" else document[name])
            if has_type(document.get(name), sql_type)
            else None
        )
        for name, sql_type in payloads.PAYLOAD.items()
    ]


@few_large_examples
@given(random=st.randoms(use_true_random=True))
def test_classifies_corrupted_responses(spark, random):
    bodies = [reply()] * 1500 + [reply(weather=MIXED_WEATHER)] * 500
    rows = [
        response(i, body=maybe_corrupt(body, random)) for i, body in enumerate(bodies)
    ]
    actual_df = classify_outcomes(make_df(spark, "responses", rows)).select(
        "request_id", "outcome"
    )
    assert_rows_equal(
        actual_df, [(row["request_id"], expected_outcome(row["body"])) for row in rows]
    )


@few_large_examples
@given(random=st.randoms(use_true_random=True))
def test_decodes_corrupted_payloads(spark, random):
    rows = [
        make_replica_record(i, i, maybe_corrupt(to_json(make_observation(i)), random))
        for i in range(1500)
    ]
    expected = [
        (row["source_id"], row["payload"], *expected_fields(row["payload"]))
        for row in rows
    ]
    assert_rows_equal(payloads.decode(make_df(spark, "raw_records", rows)), expected)


@few_large_examples
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "city": st.text(),
                "temperature": st.floats(allow_nan=False, allow_infinity=False),
                "humidity": st.integers(-(2**31), 2**31 - 1),
                "created_at": st.none() | st.datetimes(datetime(1900, 1, 1)),
                "trace_id": st.none() | st.text(),
            }
        ),
        min_size=30,
    )
)
def test_payload_encoding_round_trips(spark, row_overrides):
    df = make_df(
        spark,
        "observations",
        [make_observation(i, **overrides) for i, overrides in enumerate(row_overrides)],
    )
    validated_df = payloads.validate(
        df.select(payloads.encode(df.columns).alias("payload"))
    )
    assert (
        validated_df.filter("reason IS NULL").select(*OBSERVATIONS).collect()
        == df.collect()
    )


def test_duplicate_key_handling_is_independent_of_whitespace_and_extra_fields(spark):
    body = '{"name":"A","weather":[{"description":"x","b":1,"b":2},{"a":1,"a":2}]}'
    bodies = [
        body,
        f" {body}",
        body.replace('"b":1', ",".join(f'"b{n // 2}":{n}' for n in range(40))),
    ]
    responses_df = make_df(
        spark, "responses", [response(i, body=text) for i, text in enumerate(bodies)]
    )
    assert_rows_equal(
        flatten(responses_df).select("city", "description"), [("A", "x")] * 3
    )


def test_rejects_json_with_injected_end_sentinel(spark):
    text = '{"name":"A","city":"A"},{"_end_of_json_text":true}] junk'
    assert (
        classify_outcomes(make_df(spark, "responses", [response(1, body=text)]))
        .first()
        .outcome
        == "bad_json"
    )
    assert_rows_equal(
        payloads.extract(
            make_df(spark, "raw_records", [make_replica_record(1, 1, text)]), ["city"]
        ),
        [("",)],
    )


def test_schema_drift_counts_duplicate_keys_once_per_record(spark):
    texts = [
        '{"city":{"a":1,"a":2},"humidity":7}',
        '{"a":1,"a":2}',
        '{"a":"one","b":null,"a":2}',
    ]
    drift_df = audit.detect_schema_drift(
        make_df(
            spark,
            "raw_records",
            [make_replica_record(i, i, text) for i, text in enumerate(texts)],
        )
    )
    expected = [
        ("city", "object", 1),
        ("humidity", "number", 1),
        ("a", "number", 2),
        ("b", "null", 1),
    ]
    assert_rows_equal(drift_df.select("field_name", "json_type", "n_records"), expected)


def test_validation_plan_has_few_optimizer_constraints(spark):
    validated_df = payloads.validate(
        make_df(spark, "raw_records", [make_replica_record(1, 1)])
    )
    assert (
        validated_df._jdf.queryExecution().optimizedPlan().validConstraints().size()
        < 100
    )


def test_parses_long_strings_and_many_extra_fields_without_truncation(spark):
    extra_fields = {f"extra {i}": i for i in range(20_000)}
    rows = [
        make_replica_record(1, 1, description="x" * 1_000_000),
        make_replica_record(2, 2, **extra_fields),
    ]
    rows += [make_replica_record(3, 3, rows[0]["payload"][:-1])]
    validated_df = payloads.validate(make_df(spark, "raw_records", rows)).selectExpr(
        "id", "length(description)", "reason"
    )
    assert_rows_equal(
        validated_df,
        [(1, 1_000_000, None), (2, len("few clouds"), None), (None, None, "no_object")],
    )


def test_response_with_only_name_uses_default_values(spark):
    readings_df = flatten(
        make_df(
            spark,
            "responses",
            [response(1, city="asked for", body='{"name": "Answered"}')],
        )
    )
    assert_rows_equal(
        readings_df,
        [
            (
                1,
                "Answered",
                "",
                0.0,
                0.0,
                0.0,
                0.0,
                0,
                0,
                0.0,
                0,
                "",
                0,
                False,
                at(1),
                trace(1),
            )
        ],
    )


def test_syntax_error_in_field_invalidates_whole_document(spark):
    texts = [
        '{"name": "A", "weather": [{"description": "rain"], "city": "A"}',
        '{"name": "A", "city": "cut\n}',
    ]
    responses_df = make_df(
        spark, "responses", [response(i, body=text) for i, text in enumerate(texts)]
    )
    records_df = make_df(
        spark,
        "raw_records",
        [make_replica_record(i, i, text) for i, text in enumerate(texts)],
    )
    assert_rows_equal(
        classify_outcomes(responses_df).select("outcome"), [("bad_json",)] * 2
    )
    assert_rows_equal(
        payloads.validate(records_df).select("reason"), [("no_object",)] * 2
    )
    assert audit.detect_schema_drift(records_df).count() == 0


def test_schema_drift_handles_whitespace_and_empty_keys(spark):
    compact_json = to_json(make_observation(1) | {"": None})
    texts = [compact_json, f" {compact_json}", '{"":null}']
    drift_df = audit.detect_schema_drift(
        make_df(
            spark,
            "raw_records",
            [make_replica_record(i, i, text) for i, text in enumerate(texts)],
        )
    )
    assert_rows_equal(
        drift_df.select("field_name", "n_records"),
        [("", 3), *((name, 2) for name in OBSERVATIONS)],
    )


def test_duplicate_key_resolves_to_last_value(spark):
    records_df = make_df(
        spark,
        "raw_records",
        [make_replica_record(1, 1, '{"city": "first", "humidity": 1, "city": "last"}')],
    )
    assert_rows_equal(payloads.extract(records_df, ["city", "humidity"]), [("last", 1)])


def test_sql_json_functions_return_defaults_for_missing_or_invalid_values(spark):
    register_json_functions(spark)
    documents = ['{"a": "7"}', '{"a": 7}', '{"a": 7.5}', '{"a": true}']
    documents += ['{"a": null}', '{"b": 7}', '{"a": 7} tail', None]
    records_df = make_df(
        spark,
        "raw_records",
        [make_replica_record(i, i, text) for i, text in enumerate(documents)],
    )
    actual_df = records_df.selectExpr(
        *(
            f"json_{json_type}(payload, 'a')"
            for json_type in ("string", "number", "integer", "boolean")
        )
    )
    expected_valid = [
        ("7", 0.0, 0, False),
        ("", 7.0, 7, False),
        ("", 7.5, 0, False),
        ("", 0.0, 0, True),
    ]
    assert_rows_equal(actual_df, expected_valid + [("", 0.0, 0, False)] * 4)
