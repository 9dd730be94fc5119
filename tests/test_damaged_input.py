"""Fuzz tests comparing page, CSV line and timestamp parsing with Python's parsers on corrupted synthetic input."""

from __future__ import annotations

import csv
import json
import random
import re
from datetime import UTC, datetime

from pyspark.sql import functions as F

from jobatlas.functions.dates import parse_iso_time
from jobatlas.schemas import LISTED_CITY, RESPONSE
from jobatlas.sources.city_lists import parse_city_lines
from jobatlas.sources.pages import explode_postings, parse_pages
from tests.builders import make_df, make_response, collect_sorted


def make_corrupted_copies(originals, noise_chars, count=4_000):
    """Yield copies of the original texts with up to three random character insertions, substitutions or deletions."""
    rng = random.Random(9)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *noise_chars])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def reference_parse_postings(body):
    def cast_to_string(value):
        if isinstance(value, bool | list | dict):
            raise TypeError
        return None if value is None else str(value)

    def validate_type(value, expected_type):
        if value is not None and not isinstance(value, expected_type):
            raise TypeError
        return value

    try:
        postings = []
        for result in validate_type(json.loads(body)["results"], list):
            keywords = validate_type(result.get("keywords"), list)
            validated_keywords = keywords and [
                validate_type(keyword, str) for keyword in keywords
            ]
            postings.append(
                (
                    cast_to_string(result.get("id")),
                    validate_type(result.get("remote"), bool),
                    validated_keywords,
                )
            )
        return postings
    except (ValueError, TypeError, KeyError, AttributeError):
        return []


def test_page_parsing_matches_reference(spark):
    page_results = [
        [
            {"id": 1, "remote": True, "keywords": ["a", None]},
            {"id": 'x"\\y', "more": {"id": [1]}},
        ],
        [{"id": "true", "keywords": []}, {"id": "[1]", "remote": None}],
        [{"id": True}],
        [{"keywords": [7]}],
    ]
    bodies = list(
        make_corrupted_copies(
            [json.dumps({"results": results}) for results in page_results],
            '"\\{}[],:1 \né',
        )
    )
    responses_df = make_df(
        spark,
        RESPONSE,
        [make_response(page_id, body=body) for page_id, body in enumerate(bodies)],
    )
    expected = [
        (page_id, position, *values)
        for page_id, body in enumerate(bodies)
        for position, values in enumerate(reference_parse_postings(body), start=1)
    ]
    assert (
        collect_sorted(
            explode_postings(parse_pages(responses_df)),
            "page_id",
            "position",
            "id",
            "remote",
            "keywords",
        )
        == expected
    )


def reference_parse_city(line):
    def parse_number(numeric_type, text):
        if " " in text:
            raise ValueError
        return numeric_type(text) if text else None

    try:
        (fields,) = csv.reader([line], strict=True)
        *int_fields, name, country, growth, code, rank = fields
        # Python's CSV reader accepts quotes inside unquoted fields, so reject them explicitly.
        if (
            len(int_fields) != 3
            or not rank
            or '"' in re.sub(r'(?<![^,])"(""|[^"])*"', "", line)
        ):
            return None
        text_fields = (name or None, country or None)
        return (
            *(parse_number(int, field) for field in int_fields),
            *text_fields,
            parse_number(float, growth),
            code or None,
            parse_number(int, rank),
        )
    except (ValueError, csv.Error):
        return None


def test_city_line_parsing_matches_reference(spark):
    originals = ['12,"3",,"A, ""B""",C,-0.5,W,7', '1,2,3," ","",4,\\,5']
    lines = list(enumerate(make_corrupted_copies(originals, '",\\ +-.1é#')))
    parsed_df = parse_city_lines(
        make_df(spark, "line_id int, line string", lines)
    ).filter("reason IS NULL")
    expected = [
        (line_id, *values)
        for line_id, line in lines
        if (values := reference_parse_city(line))
    ]
    assert collect_sorted(parsed_df, "line_id", *LISTED_CITY.names) == expected


def reference_parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", text
    ):
        return None
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def test_timestamp_parsing_matches_reference(spark):
    originals = [
        "2024-02-29T23:59:59Z",
        "2025-11-02T01:30:00.1234567-05:30",
        "1582-10-10T00:00:00+20:00",
    ]
    rows = list(enumerate(make_corrupted_copies(originals, "012369-+:. ")))
    parsed_df = make_df(spark, "n int, text string", rows).select(
        "n", parse_iso_time(F.col("text"))
    )
    assert collect_sorted(parsed_df) == [
        (row_id, reference_parse_timestamp(text)) for row_id, text in rows
    ]
