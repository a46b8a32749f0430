"""Tests for scalar column functions. The malformed inputs are synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dnsrollup.feeds import STANDARD_RULES, LineRules
from dnsrollup.functions import addresses, domains, keys, lines, times
from dnsrollup.plans.feed_values import with_feed_value
from tests.support.tables import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps every key of ``cases`` to its value."""

    def assert_cases(expression, cases, data_type="STRING"):
        input_df = make_df(spark, [(value,) for value in cases], f"topic {data_type}")
        assert (
            dict(input_df.select("topic", expression(F.col("topic"))).collect())
            == cases
        )

    return assert_cases


def test_split_drops_trailing_empty_fields_only(check):
    check(
        lambda line: lines.split_fields(line, "|"),
        {
            "a|b|c|d": ["a", "b", "c", "d"],
            "a|b|c|": ["a", "b", "c"],
            "a|b|a||": ["a", "b", "a"],
            "a|b|c||e": ["a", "b", "c", "", "e"],
            "|b|c|d": ["", "b", "c", "d"],
            "|||": [],
            "": [""],
            None: None,
        },
    )


@pytest.mark.parametrize("delimiter", ["\t", ".", "\\", "aa", "a.", "\\E", "é"])
def test_split_supports_literal_delimiters_of_any_length(check, delimiter):
    def get_expected_fields(text):
        fields = text.split(delimiter)
        while text and fields and not fields[-1]:
            fields.pop()
        return fields

    rng = random.Random(0)
    tokens = [delimiter, delimiter[0], "x"]
    inputs = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(200)]
    cases = {text: get_expected_fields(text) for text in inputs}
    check(lambda line: lines.split_fields(line, delimiter), cases)


def test_reject_reason_reports_first_failed_rule(check):
    check(
        lambda line: lines.reject_reason(lines.split_fields(line, "|"), STANDARD_RULES),
        {
            "1.2.3.4|a|20240230240000|;": None,
            "1.2.3.4|a|20240101120700||0": None,
            "1.2.3.4|a|20240101120700|": "too_few_fields",
            None: "too_few_fields",
            "bad||bad|bad": "field_0",
            "1.2.3.4|a\u0085|bad|bad": "field_1",
            "1.2.3.4|a|20240101126000|bad": "field_2",
            "1.2.3.4|a|20240101120700|1.1.1.1\n": "field_3",
        },
    )


def test_permissive_rules_still_require_four_fields_and_valid_minute(check):
    rules = LineRules(",", 1, (".*",) * 5)
    check(
        lambda line: lines.reject_reason(lines.split_fields(line, ","), rules),
        {
            "a,b,202401011259,d": None,
            "a,b,202401011259": "too_few_fields",
            "a,b,202401011260,d": "bad_time",
            "a,b,20240101125,d": "bad_time",
        },
    )


@pytest.mark.parametrize(
    "pattern", [r"a|a\.b", r"\Qa.b", r"\Qa\E\.b", r"(?x) a \. b # c", r"a[.#]b"]
)
def test_patterns_require_full_match(check, pattern):
    cases = {"a.b": True, "axb": False, "a.b\n": False, "xa.b": False}
    check(lambda text: lines.matches(text, pattern), cases)


def test_ip_number_tolerates_malformed_octets(check):
    check(
        addresses.ip_number,
        {
            "1.2.3.4": 16909060,
            "255.255.255.255": 4294967295,
            "": -1,
            "1.2.3": 16909056,
            "1.2.3.4.5": 16909060,
            "256.1.1.1": 65793,
            "300.1.1.1": 738263297,
            "1.x.3.4": 16777988,
            "-1.0.0.0": -16777216,
            "+1.+.-.000000000004": 16777220,
            " 1.2.3.4": 131844,
            "99999999999.2.3.4": 131844,
            "::1": 0,
            None: None,
        },
    )


def test_first_answer(check):
    check(
        addresses.first_answer,
        {
            "1.1.1.1;2.2.2.2": "1.1.1.1",
            "1.1.1.1;": "1.1.1.1",
            " 1.1.1.1 ": " 1.1.1.1 ",
            " 1.1.1.1 ;2.2.2.2": "1.1.1.1 ",
            ";2.2.2.2": "",
            "; ;": "",
            "": "-1",
            ";": "-1",
            " ;;\n": "-1",
        },
    )


def test_answer_addresses_are_distinct_and_well_formed(check):
    check(
        addresses.answer_addresses,
        {
            "2.2.2.2;1.1.1.1;2.2.2.2": ["2.2.2.2", "1.1.1.1"],
            "1.1.1.01;1.1.1.256;1.1.1;1.1.1.1.1;;0.0.0.0": ["0.0.0.0"],
            "": [],
        },
    )


def test_clean_domain(check):
    longest_valid = "a" * 252 + ".com"
    invalid = [
        "a" + longest_valid,
        "example.com..",
        "example.com\n.",
        "example.com .",
        "_x.example.com",
    ]
    invalid += [
        "-a.com",
        ".com",
        "example.museum",
        "localhost",
        "1.2.3.4",
        "\u0130.com",
        "",
        None,
    ]
    check(
        domains.clean_domain,
        {
            "WWW.Example.COM.": "www.example.com",
            "\texample.com? ": "example.com",
            "\u212a.com": "k.com",
            longest_valid + ".": longest_valid,
            **{
                name: name
                for name in ("a..com", "a-.com", "4.3.2.1.in-addr.arpa", longest_valid)
            },
            **dict.fromkeys(invalid),
        },
    )


def test_parent_names(check):
    check(
        domains.parent_names,
        {"a.com": ["a.com"], "a..b.com": ["b.com", ".b.com", "a..b.com"]},
    )


def test_slot_extraction_does_not_require_valid_date(check):
    cases = {"20240101120459": "01", "202401011205": "02", "20240230235959": "12"}
    check(times.slot_of_digits, cases)


def test_parse_time_returns_null_for_invalid_or_pre_epoch_timestamps(check):
    invalid = [
        "20230229120000",
        "20240101240000",
        "19691231235959",
        "00000000000000",
        "soon",
    ]
    check(
        times.parse_time,
        {
            "20240229235959": datetime(2024, 2, 29, 23, 59, 59),
            "19700101000000": datetime(1970, 1, 1),
            **dict.fromkeys(invalid),
        },
    )


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 34, 59, 999999)
    check(times.hour_text, {dst_gap_time: "2024031002"}, "TIMESTAMP_NTZ")
    check(
        lambda timestamp: times.period_start(timestamp, times.SLOT),
        {
            dst_gap_time: datetime(2024, 3, 10, 2, 30),
            datetime(1969, 12, 31, 23, 59, 59, 5): datetime(1969, 12, 31, 23, 55),
        },
        "TIMESTAMP_NTZ",
    )


def test_salt_is_md5_prefix(check):
    key = "02|2024010112|www.example.com|NULL|3|192.0.2.1|1|750000"
    check(keys.salted, {key: f"40c412d1|{key}"})


def test_stored_count_accepts_only_digits(check):
    invalid = ["", "-1", "+1", " 1", "1\n", "1.0", "1" * 19, None]
    check(keys.stored_count, {"007": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)})


def test_feed_settings_support_special_characters(spark):
    values = {"it's": "a\\b", "${topic}": "'", "": "é"}
    topics_df = make_df(
        spark, [(topic,) for topic in [*values, "other"]], "topic STRING"
    )
    assert dict(with_feed_value(topics_df, "value", values).collect()) == {
        **values,
        "other": None,
    }
