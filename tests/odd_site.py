"""A small synthetic dataset covering edge cases. The malformed lines are synthetic as well."""

import json
import random
from datetime import UTC, datetime
from math import inf, nan

from tests.support import add_file_positions

MAX_INT64 = 2**63 - 1

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
BUSINESSES = [f"b{i}" for i in range(22)] + [
    "B1",
    " b1",
    '"b2"',
    "a,b",
    "",
    "é",
    "～",
    "🍜",
]
USERS = [f"u{i}" for i in range(30)] + [
    "U1",
    "u1 ",
    '"u2"',
    "#u",
    "u\\3",
    "e\u0301",
    "x\ny",
]
HEADER = ("user_id", "business_id", None)

TEXTS = [
    "a  b",
    "",
    " A a ",
    "x\r\ny\rz\n",
    "tab\there\xa0too",
    "é e\u0301 🍜",
    "\r\r\n\n",
    None,
]
TIMES = [
    datetime(2021, 1, 31, 23, 59, 59, 999_999, UTC),
    datetime(2021, 2, 1, tzinfo=UTC),
    datetime(2023, 12, 31, 23, 30, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    None,
]


def _make_map_entries(n):
    return [(f"k{i}", "2") for i in range(n)]


def _make_business_profiles(choice):
    rows = [
        ("b0", "Outdated", 99.0, 10**9, _make_map_entries(30)),
        ("b3", "Outdated", 4.0, 1, None),
    ]
    rows += [
        (
            business_id,
            f"Name {i}",
            choice([1.0, 2.5, 4.0, 5.0]),
            choice(range(200)),
            _make_map_entries(i % 8),
        )
        for i, business_id in enumerate([*BUSINESSES[:20], *BUSINESSES[22:], "unrated"])
    ]
    rows += [
        ("b3", None, nan, 5, None),
        ("b4", "", -inf, 7, []),
        ("b5", "Five", 3.0, None, None),
    ]
    return [*rows, rows[-1]]


def _make_user_profiles(choice):
    rows = [("u0", 99.0, -5, 10**12, 0, 0, "1066-10-14")]
    rows += [
        (
            user_id,
            choice([1.5, 3.25, 4.0]),
            choice(range(50)),
            choice(range(9)),
            1,
            2,
            f"201{i % 9}-03-27",
        )
        for i, user_id in enumerate([*USERS[:28], *USERS[30:], "unrated"])
    ]
    return rows + [
        ("u3", nan, 1, 1, 1, 1, "2015"),
        ("u4", 3.0, 1, MAX_INT64, 1, 0, "2015-00-00"),
        ("u5", 3.0, 1, MAX_INT64, 5, -MAX_INT64, "2016-01-01 10:00:00"),
        ("u6", 3.0, None, None, 1, 1, "03/27/2015"),
        ("u7", 3.0, 1, 1, 1, 1, "２０１５-01-01"),
        ("u8", 3.0, 1, 1, 1, 1, "+201"),
        ("u9", 3.0, 1, 1, 1, 1, None),
    ]


def _ratings(choice, n, users):
    stars = [1.0, 2.0, 3.0, 4.0, 4.0, 5.0] * 8 + [0.0, 3.5, None, nan, inf]
    rows = [
        (choice([*users, None]), choice([*BUSINESSES, None]), choice(stars))
        for _ in range(n)
    ]
    return [
        HEADER,
        *rows[: n // 2],
        HEADER,
        ("user_id", "b1", 5.0),
        *rows[n // 2 :],
        *rows[:9],
    ]


def _make_matrix_lines(choice, n):
    numbers = ["0.5", "0", "1.", ".25", "2e-05", " 0.75 ", "+1E-1", "-0.0"]
    lines = [",".join(choice(numbers) for _ in range(10)) for _ in range(n)]
    prefix = lines[0].rpartition(",")[0]
    invalid_fields = [
        "nan",
        "None",
        "",
        "1e999",
        "1d",
        "0x1p0",
        "1 2",
        "\t1",
        "１",
        ".",
        "1e",
    ]
    edge_cases = [
        "",
        prefix,
        f"{prefix},1,more,",
        f"'{prefix},1'",
        f"''{prefix},1'",
        f" '{prefix},1'",
    ]
    return [
        *lines[:5],
        *edge_cases,
        *(f"{prefix},{field}" for field in invalid_fields),
        *lines[5:],
    ]


def _make_delivery_lines(choice):
    business = {
        "business_id": "b1",
        "stars": 2,
        "review_count": 3,
        "hours": {"Mon": "1:0-2:0"},
    }
    user = {
        "user_id": "u1",
        "average_stars": 4.5,
        "review_count": 1,
        "useful": 1,
        "funny": 2,
    }
    user |= {"cool": 3, "yelping_since": "2001-01-01"}
    resent_user = {
        "user_id": "u7",
        "average_stars": 3,
        "useful": 0,
        "funny": 0,
        "yelping_since": "",
    }
    records = {
        "business": [
            business,
            business | {"stars": 4.5, "hours": None},
            business | {"stars": "1.0"},
            business | {"business_id": "b20", "review_count": 5000},
            business | {"business_id": "b3"},
            business | {"business_id": "é", "hours": {}, "old": {"stars": None}},
            business | {"review_count": 3.0},
            business | {"review_count": MAX_INT64 + 1},
            business | {"hours": []},
            business | {"business_id": 7, "stars": None},
            {"Business_id": "b1", "stars": 1, "review_count": 1},
            [business],
        ],
        "user": [
            user,
            user | {"user_id": "u28", "useful": MAX_INT64},
            user | resent_user,
            user | {"yelping_since": 2015},
            user | {"cool": None},
            user | {"funny": True},
        ],
        "review": [
            {"user_id": "u10", "stars": "5", "business_id": 3},
            {"business_id": "b1"},
        ],
        "photo": [{"business_id": "b2", "user_id": "u1", "stars": 1e2}] * 9 + [{}],
        "tip": [{"user_id": "u10", "business_id": "new", "time": 1}] * 2
        + [{"user_id": "u1"}],
        "checkin": [
            {"business_id": "b1", "time": {"Mon-1": 4}},
            {"business_id": "b0"},
            {"business_id": "b2", "time": {"Mon-1": 4, "Tue-2": None}},
            {"business_id": "b2", "time": "n/a"},
        ],
    }
    lines = [
        (entity, json.dumps(row)) for entity, rows in records.items() for row in rows
    ]
    lines += [
        ("photo", text)
        for text in ["", "  ", "\t", "null", '{"business_id":"b', '"text"']
    ]
    lines += [
        ("photo", '{"business_id":"b1"}' + suffix)
        for suffix in [" ", "x", "{}", ",{}", "]"]
    ]
    lines += [("Photo", '{"business_id":"b1"}'), ("", ""), ("ratings", "user_id,b,1")]
    ratings = [
        f"{choice(USERS[:30])},{choice(BUSINESSES[:6])},{choice('12345')}"
        for _ in range(40)
    ]
    ratings += [
        "user_id",
        "user_id,x,y",
        " user_id,x",
        "",
        " ",
        "u1",
        "u1,",
        ",b1,4",
        "u1,b1",
    ]
    ratings += [
        "u1,b1,",
        "u1,b1, ",
        "u1,b1,nan",
        "u1,b1, 4 ,x",
        '"u1","b1",2.',
        "u1,b1,1e999",
    ]
    ratings += ["u0,flat,1", "u1,rare,1", "u2,evened,1"]
    return lines + [("rating", line) for line in ratings]


def make_edge_case_tables():
    """Return the edge-case rows for every table, keyed by table name."""
    choice = random.Random(7).choice
    user_ids = [*USERS, "ghost", None]
    business_ids = [*BUSINESSES, "ghost", "ghost", "Ghost", None]
    authors = [user for user in user_ids if user != "u10"]
    # `flat` has a constant rating that is not exactly representable as a double, `rare` has only
    # two raters, and all ratings of `evened` become equal once the delivery is applied.
    edge_ratings = [
        (user, "flat", stars) for user in USERS[:9] for stars in (3.0, 4.0, 4.0)
    ]
    edge_ratings += [("u0", "rare", 5.0), ("u2", "rare", 2.0)]
    edge_ratings += [
        ("u0", "evened", 3.0),
        ("u1", "evened", 3.0),
        ("u2", "evened", 5.0),
    ]
    validation = [
        *_ratings(choice, 120, user_ids),
        ("u1", "ghost", 4.0),
        ("ghost", "ghost", 1.0),
    ]
    labels = [
        choice(["4.0", "1", " 5 ", "2e0", "3"] * 5 + ["", "None", "inf"])
        for _ in range(95)
    ]
    random_checkins = [
        (choice(BUSINESSES), _make_map_entries(choice(range(9)))) for _ in range(20)
    ]
    checkins = [
        ("b0", _make_map_entries(99)),
        *random_checkins,
        ("b0", _make_map_entries(20)),
        ("b1", None),
    ]
    return {
        "business_profiles": add_file_positions(_make_business_profiles(choice)),
        "user_profiles": add_file_positions(_make_user_profiles(choice)),
        "reviews": [
            (
                f"r{i % 150}",
                choice(authors),
                choice(business_ids),
                stars,
                choice(TIMES),
                choice(TEXTS),
            )
            for i, stars in enumerate([1.0, 2.0, 4.0, 5.0, 5.0, 3.0, nan, None] * 20)
        ],
        "photos": [
            (f"p{i % 50}", choice(business_ids), choice(TEXTS)) for i in range(60)
        ],
        "tips": [
            (choice(user_ids), choice(business_ids), choice(TIMES), choice(TEXTS))
            for _ in range(80)
        ]
        + [("u10", "b20", None, "again")] * 12,
        "checkins": add_file_positions([*checkins, ("ghost", _make_map_entries(50))]),
        "train_ratings": add_file_positions(
            _ratings(choice, 650, USERS) + edge_ratings
        ),
        "val_ratings": add_file_positions(validation),
        "matrix_train": add_file_positions(zip(_make_matrix_lines(choice, 80))),
        "matrix_labels": add_file_positions(zip(labels)),
        "matrix_test": add_file_positions(zip(_make_matrix_lines(choice, 100))),
        "delivery_lines": add_file_positions(_make_delivery_lines(choice)),
    }
