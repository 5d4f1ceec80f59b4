"""Column expressions on hand-picked values. The damaged texts are made up for the tests."""

import hashlib
import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat, lit, timestamp_micros, to_json, when

from tests import brute_force
from tests.helpers import make_df, to_tuples
from tests.odd_tables import (
    INVALID_JSON_OBJECTS,
    EDGE_CASE_TIMESTAMPS,
    EdgeCaseRowGenerator,
)
from varve.functions import json_values, times
from varve.functions.json_values import member_texts
from varve.functions.keys import hash_key
from varve.functions.typed_items import decode_item, encode_item, is_decodable
from varve.plans.entity import Attribute

# This timestamp falls in a DST gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15, 999_900)


@pytest.fixture
def apply(spark):
    """Provide a function that evaluates a column expression and returns the results keyed by input value."""

    def evaluate(expression, values, sql_type="string"):
        df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
        return dict(
            to_tuples(df.select("value", expression(col("value")).alias("result")))
        )

    return evaluate


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest().upper()


def decode(text):
    item = member_texts(text)
    return when(is_decodable(item), decode_item(item))


def test_parses_only_valid_timestamps_in_exact_format(apply):
    expected = dict.fromkeys(EDGE_CASE_TIMESTAMPS) | {
        "2025-03-09 02:30:15": DST_GAP_TIMESTAMP.replace(microsecond=0)
    }
    assert apply(times.parse_stamp, expected) == expected


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (times.format_stamp, "2025-03-09 02:30:15"),
        (times.format_millis, "2025-03-09 02:30:15.999"),
        (times.hour_start, datetime(2025, 3, 9, 2)),
        (times.week_start, date(2025, 3, 3)),
        (times.epoch_seconds, 1_741_487_415),
    ],
)
def test_timestamp_functions_ignore_session_time_zone(apply, expression, expected):
    assert apply(expression, [DST_GAP_TIMESTAMP, None], "timestamp_ntz") == {
        DST_GAP_TIMESTAMP: expected,
        None: None,
    }


def test_milliseconds_are_padded(apply):
    expected = {
        datetime(2025, 1, 1, microsecond=n): f"2025-01-01 00:00:00.{n // 1000:03d}"
        for n in (0, 1, 500_000)
    }
    assert apply(times.format_millis, expected, "timestamp_ntz") == expected


def test_time_zone_aware_timestamps_are_normalized_to_utc(spark):
    timestamp_col = timestamp_micros(lit(1_741_487_415_999_900))
    df = spark.range(1).select(times.to_utc_ntz(timestamp_col), hash_key(timestamp_col))
    assert to_tuples(df) == [(DST_GAP_TIMESTAMP, md5("2025-03-09 02:30:15.999"))]


def test_hash_key_skips_nulls_and_keeps_empty_strings(spark):
    rows = [("\xe9|", datetime(2025, 1, 2), -5), ("", None, 0), (None, None, None)]
    df = make_df(spark, "text string, time timestamp_ntz, number bigint", rows)
    expected = ["\xe9||2025-01-02 00:00:00.000|-5", "|0", ""]
    assert to_tuples(df.select(hash_key(*df.columns))) == [
        (md5(text),) for text in expected
    ]


@pytest.mark.parametrize("parse", [json_values.parse_object, member_texts])
def test_parses_only_a_single_valid_json_object(apply, parse):
    malformed = [
        '{},{"seal":"0"}',
        '{},{"seal":"0"}]',
        "{},0]",
        '{"a":1,"b":[}',
        '{"a":"\\x"}',
        '{"a":+1}',
        '{"a":1.}',
    ]
    expected = dict.fromkeys(INVALID_JSON_OBJECTS + malformed, False) | dict.fromkeys(
        ["{}", ' {"a": [null]}\r\n'], True
    )
    assert apply(lambda text: parse(text).isNotNull(), expected) == expected


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            "int",
            {
                '"+007"': 7,
                "2.5": 3,
                "-2.5": -3,
                "1E2": 100,
                '"1.5"': None,
                '" 1"': None,
                "true": None,
            },
        ),
        (
            "int",
            {
                "2147483647.4": 2**31 - 1,
                "2147483647.5": None,
                '"-2147483648"': -(2**31),
                "1E99": None,
            },
        ),
        (
            "date",
            {
                '"2024-02-29"': date(2024, 2, 29),
                '"2025-02-29"': None,
                '"2025-1-5"': None,
                "20250105": None,
            },
        ),
        (
            "string",
            {
                '"5"': "5",
                '"true"': "true",
                '"{}"': "{}",
                '""': "",
                "5": None,
                "true": None,
                "{}": None,
            },
        ),
        (
            "boolean",
            {"true": True, "false": False, '"true"': None, "1": None, "null": None},
        ),
    ],
)
def test_attributes_are_cast_strictly(apply, kind, expected):
    def cast_attribute(json_value):
        payload = concat(lit('{"A": 0, "a": '), json_value, lit("}"))
        return Attribute("a", kind).value(payload, member_texts(payload))

    assert apply(cast_attribute, expected) == expected


def test_attribute_rejects_unknown_type():
    with pytest.raises(ValueError, match="type must be one of"):
        Attribute("a", "money")


def test_items_are_decoded_by_type_tag(apply):
    expected = {
        "{}": "{}",
        '{"a": {"BOOL": true}, "b": {"S": "x"}}': '{"b":"x"}',
        '{"a": {"L": [{"NULL": true}, {"N": "1.0"}, {"L": []}]}}': '{"a":[null,1,[]]}',
        '{"a": {"M": {"S": {"SS": ["]}"]}}}}': '{"a":{}}',
        '{"a": {"N": "1E+2"}, "b": {"N": "1E-20"}, "c": {"N": "-0"}}': '{"a":100,"b":1.0E-20,"c":0}',
        '{"a": {"N": "1E+37"}}': f'{{"a":{10**37}}}',
        '{"a": {"L": [{"N": "1E+38"}]}}': None,
        '{"a": {"S": "x"': None,
    }
    assert apply(decode, expected) == expected


def test_decoding_random_items_matches_reference_implementation(apply):
    generator = EdgeCaseRowGenerator(seed=7)
    for text, decoded in apply(
        decode, [generator.spelled(generator.item("a")) for _ in range(3000)]
    ).items():
        expected = brute_force.decode_typed_item(json.loads(text))
        assert brute_force.canonical_json(
            decoded and json.loads(decoded)
        ) == brute_force.canonical_json(expected), text


def test_item_encoding_round_trips(spark):
    df = make_df(spark, "name string, size bigint", [('q"\\\n', -3), ("", None)])
    decoded_rows = to_tuples(
        df.select(decode(to_json(encode_item({"name": "S", "size": "N"}))))
    )
    assert [json.loads(text) for (text,) in decoded_rows] == [
        {"name": 'q"\\\n', "size": -3},
        {"name": ""},
    ]
