import json
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from chargeyard.functions.clock import calendar_columns, interval_index, interval_start
from chargeyard.functions.geo import cells_within_radius, haversine_km
from chargeyard.functions.json_text import JsonField, is_json_value, with_members
from chargeyard.functions.keys import surrogate_key
from chargeyard.functions.numbers import (
    decimal_sum,
    exceeds,
    round_half_away,
    stable_sum,
)
from chargeyard.sources.literals import create_local_df
from tests.support import values

# Synthetic payloads, many of them deliberately malformed.
JSON_OBJECTS = [
    '{"a": 1}',
    " {}\n",
    '{"a": 1, "a": 2}',
    '{"b": {"c": [1, "}"]}}',
    '{"seal": false}',
]
JSON_NON_OBJECTS = ["null", "7", '""', '"ping"', "[]", '[{"a": 1}]', "true"]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "link up",
    '{"a": 1',
    '{"a": "x',
    '{"a": 1} tail',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]}',
    '{"station_id":"A"}],"x":[1',
    '{"station_id":"A"}],"seal":true} junk',
    '{"a": 1},{}],"x":[1',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "x\n}',
    '{"a": "x\\q,"b": "y"}',
]

CONVERSIONS = {
    "string": {
        '" Ü "': " Ü ",
        '""': "",
        "12": "12",
        "1.50": "1.50",
        "1e3": "1e3",
        "-0": "-0",
        "1e999": "1e999",
        "12345678901234567890.5": "12345678901234567890.5",
        '"1.50 \\"\\u00e9"': '1.50 "é',
        '"[A]", "d": {"v": {}}': "[A]",
        "true": "true",
        "null": None,
        '{"x": 1}': None,
        "[1]": None,
        '"{not nested}"': "{not nested}",
    },
    "double": {
        "1.5": 1.5,
        '"-2.5"': -2.5,
        "1e2": 100.0,
        "1e999": None,
        '"1e999"': None,
        '"NaN"': None,
        '"7.2 kW"': None,
        '"1d"': None,
        '""': None,
        "true": None,
    },
    "int": {
        "45.5": 46,
        "-45.5": -46,
        "45.4": 45,
        '"7"': 7,
        "3000000000": None,
        '"n/a"': None,
    },
    "bigint": {"9007199254740993": 9007199254740993, "1e30": None},
    "boolean": {"true": True, '"false"': False, '"n/a"': None},
    "timestamp_ntz": {
        '"2026-07-22T10:00:00.123456+00:00"': datetime(2026, 7, 22, 10, 0, 0, 123456),
        '"2026-07-22T10:00:00-04:00"': datetime(2026, 7, 22, 10),
        '"2026-07-22T10:00:00.1234569Z"': datetime(2026, 7, 22, 10, 0, 0, 123456),
        '"2026-03-08T02:30:00"': datetime(2026, 3, 8, 2, 30),
        '"2026-07-22T10:00-04:00"': datetime(2026, 7, 22, 10),
        '"2026-07-32T25:61:00+00:00"': None,
        '"unsynced"': None,
        '"2026"': None,
        "2026": None,
    },
}


def test_json_validation_requires_single_complete_value(spark):
    df = create_local_df(
        spark,
        [(text,) for text in JSON_OBJECTS + JSON_NON_OBJECTS + MALFORMED_JSON],
        "t string",
    )
    validated_df = with_members(
        df, "t", [JsonField("a", "string")], valid="with_members"
    )
    validated_df = with_members(validated_df, "t", [], valid="without")
    for text, *valid_flags in values(
        validated_df, "t", "with_members", "without", is_json_value("t")
    ):
        assert valid_flags == [
            text in JSON_OBJECTS,
            text in JSON_OBJECTS,
            text not in MALFORMED_JSON,
        ], text


@pytest.mark.parametrize("kind", CONVERSIONS)
def test_json_field_is_cast_or_null_without_affecting_other_fields(spark, kind):
    rows = [
        (raw_value, f'{{"v": {raw_value}, "w": 1}}') for raw_value in CONVERSIONS[kind]
    ]
    df = create_local_df(spark, rows, "given string, t string")
    parsed_df = with_members(
        df,
        "t",
        [JsonField("v", kind), JsonField("w", "int"), JsonField("absent", kind)],
    )
    assert dict(values(parsed_df, "given", "v")) == CONVERSIONS[kind]
    assert set(values(parsed_df, "w", "absent")) == {(1, None)}


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    def get_strict_json_type(text: str) -> type | None:
        try:
            return type(json.loads(text, parse_constant=int))
        except ValueError:
            return None

    # Synthetic payloads with random mutations.
    rng, payloads = random.Random(1), []
    tokens = [*'{}[],:" \\1-.e', "", "]}", '"x":[', "true", ",{}", "null"]
    for _ in range(5000):
        text = list('{"a": "x", "b": [1, {"a": 2.5}], "c": null}')
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(tokens)
        payloads.append("".join(text + rng.choices(tokens, k=rng.choice([0, 0, 3]))))
    df = create_local_df(spark, [(text,) for text in payloads], "t string")
    validated_df = with_members(df, "t", [JsonField("a", "string")], valid="valid")
    for text, is_object, is_value in values(
        validated_df, "t", "valid", is_json_value("t")
    ):
        assert (is_object, is_value) == (
            get_strict_json_type(text) is dict,
            get_strict_json_type(text) is not None,
        ), text


def test_json_field_lookup_is_case_sensitive_and_top_level_only(spark):
    df = create_local_df(
        spark, [(json.dumps({"V": 1, "inner": {"v": 2}}),)], "t string"
    )
    assert values(with_members(df, "t", [JsonField("v", "int")]), "v") == [None]


def test_slots_ignore_dst_and_support_pre_epoch_timestamps(spark):
    expected_starts = {
        datetime(2026, 7, 1, 0, 15): datetime(2026, 7, 1, 0, 15),
        datetime(2026, 7, 1, 0, 14, 59, 999999): datetime(2026, 7, 1),
        datetime(2026, 3, 8, 2, 44): datetime(2026, 3, 8, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23, 45),
    }
    df = create_local_df(
        spark, [(time,) for time in expected_starts], "t timestamp_ntz"
    )
    for time, start, index in values(df, "t", interval_start("t"), interval_index("t")):
        assert start == expected_starts[time]
        assert index * 900 == (start - datetime(1970, 1, 1)).total_seconds()


def test_day_of_week_starts_with_sunday_as_zero(spark):
    friday_to_monday = [(datetime(2026, 7, day, 23),) for day in (3, 4, 5, 6)]
    df = create_local_df(spark, friday_to_monday, "t timestamp_ntz")
    days = values(df.withColumns(calendar_columns("t")), "day_of_week", "is_weekend")
    assert days == [(5, False), (6, True), (0, True), (1, False)]


def test_surrogate_keys_distinguish_nulls_empty_strings_and_separators(spark):
    parts = [None, "", "|", "1:a", "a", "a|", "0:"]
    df = create_local_df(
        spark, [(a, b) for a in parts for b in parts], "a string, b string"
    )
    assert len(set(values(df, surrogate_key("a", "b"))) - {None}) == len(parts) ** 2


def test_rounded_ratios_match_decimal_arithmetic(spark):
    pairs = [
        (n / 1000, float(d))
        for n in range(-3000, 3000, 5)
        for d in (1, 2, 3, 8, 40, 75.5)
    ]
    df = create_local_df(spark, pairs, "n double, d double")
    for n, d, rounded in values(df, "n", "d", round_half_away(col("n") / col("d"), 2)):
        exact = Decimal(repr(n)) / Decimal(repr(d))
        assert rounded == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP)), (n, d)


def test_value_equal_to_threshold_does_not_exceed_it(spark):
    pairs = [(float(n), float(Decimal(n) * Decimal("1.1"))) for n in range(-50, 4000)]
    df = create_local_df(spark, pairs, "capacity double, power double")
    threshold = col("capacity") * 1.1
    power = col("power")
    assert set(
        values(df, exceeds(power, threshold), exceeds(power + 0.01, threshold))
    ) == {(False, True)}


def test_sums_are_exact_and_order_independent(spark):
    rng = random.Random(1)
    terms = [
        (round(rng.uniform(-50, 350), 3), rng.uniform(-1e3, 1e3)) for _ in range(3000)
    ]
    results = set()
    for num_partitions in (1, 3, 7):
        rng.shuffle(terms)
        df = create_local_df(spark, terms, "reading double, other double").repartition(
            num_partitions
        )
        results.update(values(df, decimal_sum("reading"), stable_sum("other")))
    ((reading_sum, other_sum),) = results
    assert reading_sum == float(sum(Decimal(repr(reading)) for reading, _ in terms))
    assert other_sum == pytest.approx(sum(other for _, other in terms), abs=1e-9)


def test_haversine_for_one_degree_antipodal_and_identical_points(spark):
    points = [(0.0, 0.0, 0.0, 1.0), (10.3, 20.1, -10.3, -159.9), (5.0, 5.0, 5.0, 5.0)]
    df = create_local_df(spark, points, "a double, b double, c double, d double")
    assert values(df, haversine_km(*"abcd")) == pytest.approx(
        [111.19493, 20015.0868, 0]
    )


def test_cells_within_radius_is_null_for_invalid_coordinates(spark):
    coordinates = [(None, 11.0), (48.0, None), (1e9, 11.0), (float("nan"), 11.0)]
    df = create_local_df(spark, coordinates, "latitude double, longitude double")
    assert values(df, cells_within_radius(3.0, 3.0)) == [None] * 4
