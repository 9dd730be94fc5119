"""Tests for column expressions, using hand-picked values."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from jobatlas.functions.dates import (
    DEFAULT_YEARS,
    ReportingYears,
    parse_iso_time,
    year_month_label,
)
from jobatlas.functions.digests import digest
from jobatlas.functions.json_text import (
    JSON_OBJECT,
    deduplicate_entries,
    blank_string_values,
    parse_json_strict,
    json_value_type,
)
from jobatlas.functions.logs import log_entries
from jobatlas.functions.places import (
    address_city,
    address_country,
    city_country_label,
    names_no_place,
)
from jobatlas.functions.text import fold, lower_text, split_words, strip
from jobatlas.functions.titles import role_name, seniority
from tests.builders import make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"at int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("at", column_fn(F.col("value"))).collect())
    ]


def assert_maps(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_whitespace_and_case_handling_match_python(spark):
    texts = [
        "\t a b\r\n",
        "\u00a0a\u3000b\u2003",
        "\x1f\x85",
        "",
        "\u200ba",
        "İSTANBUL ΟΔΟΣ ẞ",
    ]
    assert_maps(spark, strip, {text: text.strip() for text in texts})
    assert_maps(spark, split_words, {text: text.split() for text in texts})
    assert_maps(
        spark, lower_text, {None: "none", **{text: text.lower() for text in texts}}
    )


def test_fold_lowercases_and_strips_only_latin_diacritics(spark):
    assert_maps(
        spark,
        fold,
        {
            "São PAULO": "sao paulo",
            "Hà Nội": "ha noi",
            "Старший データ": "старший データ",
        },
    )


def test_parse_iso_time_converts_to_utc(spark):
    valid_cases = {
        "2025-01-02T03:04:05Z": datetime(2025, 1, 2, 3, 4, 5),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T00:30:00.9999999+02:00": datetime(2024, 12, 31, 22, 30, 0, 999_999),
        "2024-02-29T23:00:00-05:30": datetime(2024, 3, 1, 4, 30),
    }
    invalid_inputs = [
        None,
        "",
        "2025",
        "2025-02-29T00:00:00",
        "2025-01-01t00:00:00z",
        "2025-01-01T00:00:00+0200",
    ]
    assert_maps(spark, parse_iso_time, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_string_labels_assign_fourth_quarter_to_previous_reporting_year(spark):
    timestamps = [
        datetime(2022, 10, 1),
        datetime(2023, 6, 1),
        datetime(2023, 10, 1),
        datetime(2024, 10, 1),
        None,
    ]

    def get_periods(column_fn):
        return evaluate(spark, column_fn, timestamps, "timestamp_ntz")

    assert get_periods(year_month_label) == [
        "2022-10",
        "2023-6",
        "2023-10",
        "2024-10",
        "-",
    ]
    assert get_periods(DEFAULT_YEARS.by_label) == [
        "null",
        "current_year",
        "last_year",
        "current_year",
        "null",
    ]
    assert get_periods(DEFAULT_YEARS.by_calendar) == [
        "last_year",
        "current_year",
        "current_year",
        "null",
        "null",
    ]
    calendar_years = ReportingYears(
        date(2023, 1, 1), date(2024, 1, 1), date(2024, 12, 1)
    )
    assert get_periods(calendar_years.by_calendar) == [
        "null",
        "last_year",
        "last_year",
        "current_year",
        "null",
    ]


def test_extracts_city_and_country_from_address(spark):
    cases = {
        "Alby, Norland": "alby, norland",
        "Norland": "norland, norland",
        "Dock, Old Town, Big City, Land": "old town, land",
        "Dock, Ward, Georgetown, Land": "georgetown, land",
        "Dock, Ward, Shire, Land": "dock, land",
        "Dock, Vatican City": "dock, vatican city",
        "Dock,\tPine VILLAGE , Land ": "pine village, land",
        None: None,
    }
    assert_maps(
        spark,
        lambda address: city_country_label(
            address_city(address), address_country(address)
        ),
        cases,
    )


def test_identifies_locations_excluded_from_geocoding(spark):
    cases = {
        None: True,
        "na": True,
        "none": True,
        "or remote": True,
        " na": False,
        "": False,
    }
    assert_maps(spark, names_no_place, cases)


def test_parse_json_strict_returns_null_for_malformed_documents(spark):
    # These synthetic documents are intentionally malformed.
    malformed = [
        None,
        "",
        '{"a": "1"',
        '{"a": "1"} x',
        '{"a": "1"}}',
        "{'a': '1'}",
        '{"a": NaN}',
        "[]",
    ]
    malformed += ['{"a": "1"},"x":1', '{"a": "1"},"closed":true} junk']
    malformed += ['{},"document":{}', '{}},"x":{"document":{}', "{},{}"]
    cases = {' {"a": "\\u00e9"}\n': {"a": "é"}, **dict.fromkeys(malformed)}
    assert_maps(spark, lambda text: parse_json_strict(text, JSON_OBJECT), cases)


def test_blanking_string_values_distinguishes_strings_from_other_json_types(spark):
    def get_value_types(text):
        entries = deduplicate_entries(
            F.from_json(blank_string_values(text), JSON_OBJECT)
        )
        return F.transform_values(
            F.map_from_entries(entries), lambda _, value: json_value_type(value)
        )

    cases = {
        r'{"a": "true", "b": true, "c" : "\":\\", "d": -1.5}': dict(
            a="string", b="boolean", c="string", d="number"
        ),
        '{"a": 1, "b": {"c": "d"}, "a": ["x"], "e": null}': dict(
            a="array", b="object", e=None
        ),
        '{"long": "' + 'x\\"' * 200_000 + '"}': dict(long="string"),
    }
    assert evaluate(spark, get_value_types, cases) == list(cases.values())


def test_log_entries_skips_unparseable_lines(spark):
    logs = "2025-01-01 00:00:01,500 - load - INFO - a - b\n  a trace\n2025-13-01 00:00:00,000 - load - INFO - never\n"
    assert evaluate(spark, log_entries, [logs]) == [
        [(datetime(2025, 1, 1, 0, 0, 1, 500_000), "INFO", "a - b")]
    ]


def test_digest_distinguishes_nulls_and_field_boundaries(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", None),
        (None, "abc"),
        ("abc", ""),
        ("ab", "c"),
    ]
    assert (
        make_df(spark, "a string, b string", pairs)
        .select(digest("a", "b"))
        .distinct()
        .count()
        == 5
    )


def test_extracts_seniority_and_role_from_title(spark):
    cases = {
        "Sr. ML Engineer II, Ads Team": ["senior", "machine learning engineer"],
        "lead データエンジニア (freelance)": ["lead", "data engineer"],
        "Datenanalyst für Märkte": [None, "data analyst"],
        "старший инженер данных": ["senior", "engineer data"],
        "c++  dev trainee - night shift": ["trainee", "c++ developer"],
        "engineer, machine learning": [None, "machine learning engineer"],
        "acme - data engineer": [None, "data engineer"],
        "remote - data engineer": [None, "data engineer"],
        "acme | senior (data) | ml engineer @ home": [
            "senior",
            "machine learning engineer",
        ],
        "engineer at acme": [None, "engineer"],
        "[urgent] cook, night shift": [None, "cook"],
        "senior ii": ["senior", ""],
        "": [None, ""],
    }
    assert_maps(spark, lambda title: F.array(seniority(title), role_name(title)), cases)
