"""Edge-case tests for column expressions. The malformed strings are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from starlode.functions import attributes, hours, lists, sets, text, times, vectors
from starlode.functions.columns import ratio_excess
from starlode.session import create_small_dataframe


@pytest.fixture
def check(spark):
    def check_cases(expression, cases, data_type="string"):
        inputs, expected = zip(*(cases.items() if isinstance(cases, dict) else cases))
        df = create_small_dataframe(
            spark, [(value,) for value in inputs], f"x {data_type}"
        )
        assert [row[0] for row in df.select(expression).collect()] == list(expected)

    return check_cases


def test_parse_time_requires_valid_timestamp_in_exact_format(check):
    invalid = [
        "2021-02-30 10:15:00",
        "2021-1-01 00:00:00",
        "2021-01-01",
        "2021-01-01 24:00:00",
        "",
        None,
    ]
    invalid += [
        " 2021-01-01 00:00:00",
        "2021-01-01 00:00:00\n",
        "2021-01-01T00:00:00",
        "0000-01-01 00:00:00",
    ]
    valid = {"1970-01-02 00:00:01": 86_401, "2020-02-29 00:00:00": 1_582_934_400}
    check(F.unix_seconds(times.parse_time("x")), dict.fromkeys(invalid) | valid)


def test_timestamps_round_trip_including_dst_gap(check):
    timestamps = [
        "2021-03-14 02:30:00",
        "2021-11-07 01:30:00",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
    ]
    check(times.format_time(times.parse_time("x")), dict(zip(timestamps, timestamps)))


def test_epoch_milliseconds_are_floored_and_range_checked(check):
    cases = {
        1999: "1970-01-01 00:00:01",
        -1: "1969-12-31 23:59:59",
        2**63 - 1: None,
        None: None,
    }
    check(times.format_time(times.time_from_millis("x")), cases, "bigint")


def test_elite_year_count_repairs_only_malformed_2020(check):
    cases = {
        "2019,20,20,2021": 3,
        "2020,2021": 2,
        "20,20,2020": 1,
        " 2018 , 2018,19": 1,
        "20, 20": 1,
    }
    check(
        lists.elite_year_count("x"), cases | {"120,20": 0, "20181": 0, "": 0, None: 0}
    )


def test_count_items(check):
    check(
        lists.count_items("x"),
        {"a, b": 2, "a,b": 1, "None": 1, "a, ": 2, "": 0, None: 0},
    )


def test_filter_known_items_returns_sorted_distinct_exact_matches(check):
    vocabulary = ["b", "it's ${x}", "a", ""]
    cases = {"b, a, b, A, a ": ["a", "b"], "it's ${x}, ": ["", "it's ${x}"], "a,b": []}
    check(lists.filter_known_items("x", vocabulary), cases)


def test_parse_checkins_preserves_order_and_duplicates(check):
    later = "2019-05-01 08:00:00"
    cutoff = "2019-01-01 00:00:00"
    raw_checkins = f"{later}, 2018-12-31 23:59:59, bad, {cutoff}, {later},  {later}"
    check(
        lists.parse_checkins_since("x", "2019-01-01"),
        {raw_checkins: [later, cutoff, later], "": [], None: []},
    )


@pytest.mark.parametrize(("all_day", "equal_minutes"), [(True, 1440), (False, 0)])
def test_daily_minutes(check, all_day, equal_minutes):
    weekly_hours = F.struct(*(F.col("x").alias(day) for day in hours.WEEKDAYS))
    valid = {
        "8:0-17:30": 570,
        "18:0-2:0": 480,
        " 09:00 - 17:30 ": 510,
        "0:0-0:0": equal_minutes,
    }
    invalid = dict.fromkeys(["closed", "9-17", "", "-1:0-2:0", "1:0-2:0-3:0", None])
    check(
        hours.daily_minutes(weekly_hours, equal_means_all_day=all_day)[6],
        valid | invalid,
    )


def test_attribute_value_requires_string_in_well_formed_object(check):
    valid = {'{"p": "2"}': "2", "{'p': 'None'}": "None", '{"p": "1", "p": "3"}': "3"}
    invalid = [
        '{"p": 2}',
        '{"p": "1", "p": null}',
        '{"p": "2", "q":',
        '{"p": "2"} x',
        '[{"p": "2"}]',
        "",
        None,
    ]
    check(attributes.get_attribute_value("x", "p"), valid | dict.fromkeys(invalid))


def test_flatten_attributes(check):
    def make_parking_json(literal):
        return f'{{"BusinessParking": "{literal}"}}'

    cases = {
        """{"RestaurantsPriceRange2": "2", "WiFi": "u'paid'", "n": 1}""": {
            "price_range": "2",
            "WiFi": "paid",
        },
        """{"WiFi": "None", "Mood": "{'a': True"}""": {
            "WiFi": None,
            "Mood": "{'a': True",
        },
        make_parking_json("{'lot': True, 'curb': None, 'lot': False}"): {
            "BusinessParking_lot": "False",
            "BusinessParking_curb": "None",
        },
        make_parking_json("None"): {"BusinessParking": "None"},
        make_parking_json("{}"): {},
        make_parking_json("{'lot': True, 'cu"): {},
        make_parking_json("{'lot': True, 'curb': 1}"): {},
        '{"a": "1"': None,
    }
    check(F.map_from_entries(attributes.flatten_attributes("x")), cases)


def test_word_count_handles_unicode_whitespace(check):
    check(
        text.word_count("x"),
        {"  a  b\nc ": 3, "a b c\x85d": 4, "a​b": 1, "": 0, None: None},
    )


def test_tokens(check):
    cases = {
        "The CAFÉ isn't a_b 42 x": ["café", "isn", "a_b", "42"],
        "很好 🙂": ["很好"],
        "": [],
        None: [],
    }
    check(text.tokens("x", ["the", "isn't", "back\\slash"]), cases)


def test_ngrams(check):
    cases = [
        (["a", "b", "c"], ["a", "b", "c", "a b c"]),
        (["a", "b"], ["a", "b"]),
        ([], []),
    ]
    check(text.ngrams("x", [1, 3]), cases, "array<string>")


EDGE_CASE_ITEMS = sorted(
    [
        "it's",
        'a "b"',
        "c, d",
        "{e} [f] (g)",
        " é ",
        "back\\x",
        "no\xa0break",
        "line\nbreak",
        "",
    ]
)


def test_set_literals_round_trip(check):
    check(
        sets.parse_set_literal(sets.set_literal("x")),
        [(EDGE_CASE_ITEMS, EDGE_CASE_ITEMS), ([], [])],
        "array<string>",
    )


def test_parse_set_literal_accepts_python_repr(check):
    cases = {
        repr(frozenset(EDGE_CASE_ITEMS)): EDGE_CASE_ITEMS,
        repr(set(EDGE_CASE_ITEMS)): EDGE_CASE_ITEMS,
    }
    check(
        sets.parse_set_literal("x"),
        cases | {"frozenset()": [], "{'a'": None, "text": None},
    )


def test_is_finite_vector(check):
    invalid = [
        [1.0],
        [1.0, math.nan],
        [math.inf, 0.0],
        [0.0, -math.inf],
        [1.0, None],
        None,
    ]
    is_valid = F.coalesce(vectors.is_finite_vector("x", 2), F.lit(False))
    check(
        is_valid,
        [([0.0, -2.0], True), *((vector, False) for vector in invalid)],
        "array<float>",
    )


def test_ratio_comparison_is_exact_beyond_float_precision(check):
    total = 100 * 10**16
    cases = {7 * 10**16: True, 7 * 10**16 - 1: False}
    check(ratio_excess("x", F.lit(total), 0.07) >= 0, cases, "bigint")
