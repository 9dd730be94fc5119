"""Synthetic edge-case datasets for tests, including malformed API responses, CSV lines and logs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import product

from jobatlas.sources.city_lists import HEADER
from tests.builders import (
    GAZETTEER,
    hours_after_start,
    city,
    make_delivery,
    make_run_event,
    job,
    make_posting,
    make_response,
)

UNRESOLVABLE_LOCATIONS = [
    None,
    "None",
    "NA",
    " na",
    "",
    " ",
    "Remote",
    "Alby (or REMOTE)",
    "Nowhere",
    "Atlantis",
]
SINGLE_PLACE_LOCATIONS = [
    "Alby",
    "ALBY",
    "\talby ",
    "Brix",
    "CÖTTON",
    "Cotton",
    "Xötten",
    "Norland",
]
LOCATIONS = [
    *UNRESOLVABLE_LOCATIONS,
    *SINGLE_PLACE_LOCATIONS,
    "Alby / Brix or Alby",
    "Brix; Norland",
]
DATES = [
    None,
    "",
    "3 days ago",
    "2025-02-30T10:00:00Z",
    "2025-01-01",
    "2025-01-01 10:00:00",
    "2025-01-01T10:00:00Z\n",
    "2025-01-01T24:00:00",
    "2025-03-09T02:30:00",
    "2025-01-01T00:30:00.1234567+02:00",
    "2025-07-01T23:00:00-05:30",
]
KEYWORDS = [None, [], [None], ["SQL", "sql", None, ""], ["it's", 'a "b"', "ü|x"]]
TEXTS = [
    None,
    "",
    'A "data"\r\nENGINEER\\ 🌍',
    "100% c++ (freelance)",
    " padded\t",
    "x" * 70_000 + " Data Engineer",
]


def _job_feed() -> list[dict]:
    remote_flags = (False, True, None)
    overrides = [
        *(
            {"id": f"L{n}", "location": text, "remote": remote_flags[n % 3]}
            for n, text in enumerate(LOCATIONS * 2)
        ),
        *(
            {"id": f"D{n}", "date_posted": text, "source": None}
            for n, text in enumerate(DATES)
        ),
        *(
            {"id": f"K{n}", "keywords": keywords, "page": 2}
            for n, keywords in enumerate(KEYWORDS)
        ),
        *({"id": f"T{n}", "text": text, "role": None} for n, text in enumerate(TEXTS)),
        dict.fromkeys(make_posting()),
        {"id": None, "date_posted": "junk"},
        {"id": ""},
        # Versions of one posting: unchanged, edited, reverted, retitled and with a lowercase ID. Some share a fetch.
        *(
            {
                "id": "V1",
                "text": text,
                "fetch_id": 900,
                "fetched_at": hours_after_start(900),
            }
            for text in ("a", "a", None, "", "a")
        ),
        {
            "id": "V1",
            "role": "Analyst",
            "fetched_at": hours_after_start(2000),
            "page": 3,
        },
        {
            "id": "v1",
            "role": "DATA ENGINEER",
            "location": "Brix",
            "fetch_id": 900,
            "fetched_at": hours_after_start(900),
        },
        # Updates to stored postings with a changed, null or unchanged location; the last delivery is the oldest.
        {"id": "S1", "location": "Brix"},
        {"id": "S2", "location": None},
        {"id": "S3"},
        {"id": "ONLY", "location": "Alby"},
        {"id": "S1", "location": "Cötton", "fetched_at": hours_after_start(-5)},
    ]
    deliveries = [
        make_delivery(delivery_id, **fields)
        for delivery_id, fields in enumerate(overrides, start=1)
    ]
    return deliveries + deliveries[::3]


def _feed_pages() -> list[dict]:
    valid_body = json.dumps({"next": None, "results": [make_posting(id="W")]})
    pages = [
        make_response(
            1,
            [
                make_posting(),
                make_posting(id=7, company_num_employees=60, salary={"from": 1}),
                {},
            ],
            next="2",
        ),
        make_response(
            2,
            [
                make_posting(location="Brix"),
                make_posting(id="B", role="[Remote] true", keywords=["3d"]),
            ],
            page=2,
        ),
        make_response(
            3,
            [make_posting(location="Cötton"), make_posting(id="C", date_posted="junk")],
            page=4,
            fetched_at=hours_after_start(-1),
        ),
        make_response(4, [], crawl_id=2, page=3),
        make_response(
            5,
            [make_posting(id="X", keywords="sql, python")],
            crawl_id=2,
            next="2",
            fetched_at=hours_after_start(800),
        ),
        make_response(6, [make_posting(id="X", remote="true")], crawl_id=3, next="2"),
        make_response(
            7,
            [make_posting(id="X", role={"en": "Analyst"})],
            crawl_id=3,
            next="3",
            page=2,
        ),
        make_response(
            8,
            [make_posting(id="X", logo=False), None, 3, '{"id": 1}'],
            crawl_id=3,
            next="4",
            page=3,
        ),
        make_response(11, crawl_id=6, page=-1),
        make_response(9, crawl_id=4, body=valid_body, status_code=429),
        make_response(
            10, crawl_id=4, body=json.dumps(json.loads(valid_body), indent=2)
        ),
    ]
    bodies = [
        None,
        "",
        "null",
        "[]",
        f"[{valid_body}]",
        valid_body[:-2],
        valid_body + " x",
    ]
    bodies += ["{}", '{"results": {}}', "{'results': []}"]
    pages += [
        make_response(page_id, crawl_id=5, body=body)
        for page_id, body in enumerate(bodies, start=20)
    ]
    return pages + pages[::2]


def _stored_jobs() -> list[dict]:
    day = timedelta(days=1)
    base_time = datetime(2024, 3, 10, 2, 30)
    offsets = [
        0 * day,
        0 * day,
        30 * day,
        60 * day + timedelta(microseconds=1),
        61 * day,
        200 * day,
    ]
    months = [
        (2022, 5),
        (2022, 6),
        (2022, 10),
        (2023, 5),
        (2023, 6),
        (2023, 12),
        (2024, 6),
        (2024, 7),
        (2024, 10),
    ]
    places = [
        (None, None),
        ("alby", None),
        ("nan", "nan"),
        ("unknown", "unknown"),
        ("alby", "sudland"),
        ("", ""),
    ]
    keywords = "['a', 'b', 'c', 'd', 'e', 'a']"
    titles = ["", "none", "é", "z", "z ", "😀", "ｚ"]
    return [
        *(
            job(f"s{n}", date_posted=base_time + offset, keywords=keywords)
            for n, offset in enumerate(offsets)
        ),
        *(
            job(f"m{n}", date_posted=datetime(*month, 1), remote="true")
            for n, month in enumerate(months)
        ),
        *(
            job(f"p{n}", city_geopy=place[0], country_geopy=place[1], remote="none")
            for n, place in enumerate(places)
        ),
        *(
            job(f"l{n}", job_location=(text or "none").lower(), company_name="none")
            for n, text in enumerate(LOCATIONS)
        ),
        *(
            job(f"t{n}", job_description=(text or "").lower(), url="")
            for n, text in enumerate(TEXTS)
        ),
        *(
            job("r", job_title=title, date_posted=None, employment_type="")
            for title in titles
        ),
        *(
            job(f"k{n}", keywords=text)
            for n, text in enumerate(["none", "[]", "[none, '']", "['it's', 'x']"])
        ),
        job("only", city_geopy="cötton", job_location="old text"),
        job("alias1", city_geopy="old cötton", job_location="old text"),
        job("alias2", city_geopy="old cötton", job_location="older text"),
        job("alias3", city_geopy="older cötton", job_location="older text"),
        # Transitive matches: a shared URL, then a shared description, then another shared URL.
        job("c4", url="u1"),
        job("c1", url="u1", job_description="same"),
        job("c3", url="u2", job_description="same"),
        job("c2", url="u2", city_geopy="brix city", country_geopy="sudland"),
    ]


def _replica_jobs() -> list[dict]:
    def make_replica_job(job_id: str, **fields) -> dict:
        null_fields = dict.fromkeys(
            (
                "company_num_employees",
                "logo",
                "url",
                "source",
                "city_geopy",
                "country_geopy",
            )
        )
        return job(job_id, **null_fields, **fields)

    return [
        make_replica_job("k0", keywords="none"),
        make_replica_job("k1", employment_type=None, remote=None),
        make_replica_job("p0", remote="none"),
        make_replica_job("r", job_title="z", date_posted=None),
        make_replica_job("gone", employment_type=None),
        make_replica_job("K0"),
    ]


def _run_log() -> list[dict]:
    def format_log(*entries: tuple[str, str, str]) -> str:
        return "".join(
            f"2025-03-09 {time} - load - {level} - {message}\n"
            for time, level, message in entries
        )

    success_log = format_log(
        ("01:59:59,900", "INFO", "Open"),
        ("02:00:00,150", "INFO", "Ask - twice"),
        ("03:00:00,000", "INFO", ""),
    )
    failure_log = (
        format_log(
            ("01:00:00,000", "INFO", "Step 12"),
            ("01:00:01,000", "ERROR", "Got 503 - try 2"),
        )
        + "  at line 3\n"
    )
    configs = [
        '{"a": "1", "b": "x"}',
        '{ "b":"\\u0078","a":"1"}',
        '{"a": 2}',
        '{"a": null}',
        "[]",
        "{",
        None,
    ]
    configs += ['{"a": "", "A": "{1}", "c.d": "true"}', '{"a": "1", "a": "2"}', "{}"]
    return [
        *(
            make_run_event(n, "start", 60 * n, config=config)
            for n, config in enumerate(configs, start=1)
        ),
        make_run_event(1, "success", 90, logs=success_log),
        make_run_event(
            2, "success", 150.001, logs=success_log + "trace\n" + success_log
        ),
        make_run_event(3, "fail", 180, logs=failure_log),
        make_run_event(3, "success", 180),
        make_run_event(4, "start", 245, config='{"late": "start"}'),
        make_run_event(4, "fail", 250, logs="no entries"),
        make_run_event(5, "fail", 299),
        make_run_event(8, "success", 481, logs=""),
        make_run_event(8, "fail", 482, logs=failure_log.replace("503", "7")),
        make_run_event(40, "fail", 0, etl_name="Other", logs=failure_log),
    ]


def _city_csv_lines() -> list[dict]:
    lines = [
        HEADER,
        "",
        "1,2,3,Alby,Norland,0.5,W,1",
        "4,5,6,Again,Norland,0.5,W,+1",
        ",,,,,,,2",
        '1,2,3,"A"x,N,0,W,13',
        '"7","",-9," A, ""B"" ",\\,-.5,#,3',
        "1,2,3,Few,Norland",
        "1,2,3,Too,Many,Norland,0.5,W,4",
        '1,2,3,St"ray,N,0,W,5',
        '1,2,3,"Open,N,0,W,6',
        HEADER,
        '"1,000",2,3,A,N,0,W,7',
        " 1,2,3,A,N,0,W,8",
        "1,2,3,A,N,1.2%,W,9",
        "1,2,3,A,N,NaN,W,10",
        "1,2,3,A,N,0,W,",
        "2147483648,2,3,A,N,0,W,11",
        "1.0,2,3,A,N,0,W,12",
        "1,2,3, ü , N\t,0,W,9223372036854775807",
    ]
    numbered_lines = [
        (file_name, line_no, line)
        for file_name in ("a.csv", "b.csv")
        for line_no, line in enumerate(lines, start=1)
    ]
    return [
        dict(zip(("line_id", "file_name", "line_no", "line"), (n, *row)))
        for n, row in enumerate(numbered_lines)
    ]


def _saved_searches() -> list[tuple]:
    queries = [
        None,
        "DATA\tengineer",
        "data engineer",
        "100% c++",
        "d_ta",
        "🌍",
        "engineerbuild",
    ]
    location_searches = [
        (" \t", ""),
        ("engineer", " alby"),
        ("(freelance)", "AL"),
        ("none", "none"),
    ]
    return [
        (search_id, *search)
        for search_id, search in enumerate(
            [(query, None) for query in queries] + location_searches
        )
    ]


def _city_population() -> list[dict]:
    return [
        city(1),
        city(2, country="sudland", population=999, pop2023=0),
        city(3, "brix city", "sudland", population=0),
        city(4, "cötton", pop2023=None),
        city(5, None),
        city(6, "empty"),
        city(7, type=' "a",\r\nb\r', growthrate=float("inf")),
        city(8, "", "", type=""),
        city(11),
        city(12, population=None),
    ]


def _city_listing() -> list[dict]:
    places = [
        *product(
            ("Alby", " Brix", "NA", "Remoteville", "", None),
            ("Norland", "Sudland", None),
        )
    ]
    return [
        city(n % 5 or None, name, country, type="W")
        for n, (name, country) in enumerate(places)
    ] * 2


def build_edge_case_tables() -> dict[str, list]:
    return {
        "job_feed": _job_feed(),
        "feed_pages": _feed_pages(),
        "stored_jobs": _stored_jobs(),
        "replica_jobs": _replica_jobs(),
        "run_log": _run_log(),
        "city_csv_lines": _city_csv_lines(),
        "city_population": _city_population(),
        "city_listing": _city_listing(),
        "gazetteer": GAZETTEER,
        "saved_searches": _saved_searches(),
    }
