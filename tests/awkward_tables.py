"""Small input tables covering edge cases.

All texts, accounts and malformed records here are synthetic test data.
"""

import json
import random
from datetime import timedelta

from tests.support import at

TEXTS = [
    None,
    "",
    " \t\u00a0\u3000",
    "12 34 !!!",
    "the of a",
    "NULL",
    "Ada Quill is good",
    "QUILL, ada: not good, never bad, no no great",
    "not 5 good and not-bad, not\u200bgood, meh",
    "RT @Ada_HQ: Bo Ürn says the votes counted [link]",
    "RT\u00a0@bo-team @ada_hq @a @9z @nobody mail bob@example.com bo ürn",
    "[link] What a win",
    "[link][link]",
    "bad link in",
    "see https://sho.example/x\u2003great bitXly/q HTTP://A.B/c @Fan_One",
    "#Vote #a#b # #Élan_2 good ada quill",
    "#vote #quiet @fan_two",
    "#quiet #alone#far",
    "#far bad bad bad #Vote #vote",
    "#island",
    'she said "so, ""good""" \\ back\\"slash \\',
    '"',
    "line one\r\nline two\nthree\rfour\n\n\n\n",
    "bare\rreturn",
    "  outer spaces  ",
    "sooooo goood!!!! 😀😀😀😀 aa 🤦\u200d♀\ufe0f 𝒜𝒷𝒸 𐐀𐐀𐐀",
    "donâ€™t • château e\u0301 ПРИВЕТ ネけ ２０２４ Straße a\x1cb\x85c",
    "big tax plan tax plan quickly walking walked the votes was",
    "Ada Quill and Bo Ürn on taxes; bo urn",
]
LONG_TEXT = "Ada Quill " + "great tax plan, " * 2500 + "not good"

# Timestamps at and around day, week, hour and half-hour boundaries, and a daylight saving time transition.
TIMES = [
    at(day) + timedelta(minutes=minutes, microseconds=microseconds)
    for day in (
        "2024-02-29",
        "2024-03-03",
        "2024-03-04",
        "2024-03-05",
        "2024-03-10",
        "2024-03-11",
    )
    for minutes, microseconds in ((0, -1), (0, 0), (30, 0), (60, 0), (90, 1), (150, 0))
]
AUTHORS = {1: "Ada_HQ", 2: "bo-team", 3: "Fan_One", 2**62: "fan_two", 5: "Stranger"}
COUNTS = [None, 0, 0, 1, 7, 2**40]
FIRST_ID = 1_030_000_000_000_000_001

_random_choice = random.Random(7).choice


def _post_id(index: int) -> int:
    return FIRST_ID + index + (index % 4 << 51)


def _stored_posts() -> list[tuple]:
    feeds = [("public", "ada")] * 4 + [
        ("public", "bo"),
        ("official", "ada"),
        ("official", "bo"),
    ] * 2
    rows = [
        (
            *_random_choice(feeds),
            f"id_{_post_id(_random_choice(range(120)))}",
            _random_choice([None, 3, 3, *AUTHORS]),
            _random_choice(TIMES),
            text,
        )
        for text in [LONG_TEXT, *TEXTS * 8]
    ]
    rows += [
        ("public", "Ada", "id_1", 9, TIMES[0], "good"),
        ("public", "a/b=ç %41", "not an id", 3, TIMES[1], "bad"),
        ("public", "", "id_3", None, TIMES[1], None),
        ("official", "007", "id_4", 1, TIMES[2], "tax"),
        ("official", "mute", "id_5", 1, TIMES[2], None),
        ("Official", "ada", "id_6", 1, TIMES[2], "good"),
    ]
    return [
        (2**33 - 40 + 3 * index, *row, _random_choice(COUNTS), _random_choice(COUNTS))
        for index, row in enumerate(rows)
    ]


def _fetch_events() -> list[tuple]:
    """Generate (post ID, fetch time) pairs. Most posts are fetched several times, some of them days late."""
    events = {
        (
            _post_id(_random_choice(range(120))),
            _random_choice(TIMES) + timedelta(days=_random_choice([0, 2])),
        )
        for _ in range(260)
    }
    return sorted(events)


def _public_posts() -> list[tuple]:
    texts = [*TEXTS, *["ada quill good", "BO ÜRN bad"] * 10]
    languages = ["en"] * 8 + ["EN", "en-gb", None]
    rows = [
        (
            post_id,
            _random_choice([None, 3, 3, 5]),
            _random_choice(TIMES),
            _random_choice(texts),
            _random_choice(languages),
            _random_choice(COUNTS),
            1,
            fetched_at,
        )
        for post_id, fetched_at in _fetch_events()
    ]
    return rows + rows[::9]


def _timeline_posts() -> list[tuple]:
    rows = []
    for post_id, fetched_at in _fetch_events():
        author_id = _random_choice([1, 1, 2, 5])
        is_retweet = _random_choice([None, False, False, True])
        post_fields = (
            _random_choice(TIMES),
            _random_choice(TEXTS),
            _random_choice(COUNTS),
            _random_choice(COUNTS),
        )
        rows.append(
            (
                post_id,
                author_id,
                AUTHORS[author_id],
                *post_fields,
                is_retweet,
                fetched_at,
            )
        )
    return rows + rows[::9]


def _account_snapshots() -> list[tuple]:
    rows = []
    for author_id, fetched_at in sorted(
        {(_random_choice(list(AUTHORS)), _random_choice(TIMES[4:])) for _ in range(150)}
    ):
        screen_name = _random_choice(
            [AUTHORS[author_id]] * 8 + [AUTHORS[author_id].upper(), "ada_hq"]
        )
        description = _random_choice(["hello"] * 6 + [None, None, "", "hello "])
        rows.append(
            (
                author_id,
                screen_name,
                None,
                description,
                _random_choice(COUNTS),
                3,
                _random_choice(COUNTS),
                fetched_at,
            )
        )
    return rows + rows[::9]


def _status_json(**overrides) -> str:
    return json.dumps(
        {
            "id": FIRST_ID,
            "created_at": "2024-03-10T02:30:00+05:30",
            "full_text": "a\n😀",
            **overrides,
        }
    )


CSV_BODIES = [
    ",str_id,created_at,full_text,favorite_count,retweet_count",
    "10,id_1,2/9/2024 7:05,good,1,2",
    "2,id_2,02/29/2024 23:59,,,",
    '2,"id_3","3/10/2024 2:30","a, ""b""\r\nc\\",+5,"-6"',
    '-2147483648,id_4,12/31/2024 00:00,"",9223372036854775807,""',
    "+007,id_5,1/1/2024 0:00, not bad ,0,0",
    f'3,id_6,1/1/2024 0:00,"{LONG_TEXT.replace(",", chr(34) * 2)}",0,0',
    "2147483648,id_1,2/9/2024 7:05,x,1,2",
    "1,id_1,2/9/2024 7:05,x,9223372036854775808,2",
    "1,id_1,2/30/2024 7:05,x,1,2",
    "1,id_1,13/1/2024 7:05,x,1,2",
    "1,id_1,2/9/2024 24:00,x,1,2",
    "1,id_1,2/9/2024 7:60,x,1,2",
    "1,id_1,2/9/24 7:05,x,1,2",
    "1,id_1,2/9/2024 7:05:00,x,1,2",
    "1,id_1,2/9/2024 7:05,x, 1,2",
    "1,id_1,2/9/2024 7:05,x,1.0,2",
    "1,id_１,2/9/2024 7:05,x,1,2",
    '1,"id_1\n",2/9/2024 7:05,x,1,2',
    ",id_1,2/9/2024 7:05,x,1,2",
    "1,id_1,2/9/2024 7:05,x,1",
    "1,id_1,2/9/2024 7:05,x,1,2,",
    '1,id_1,2/9/2024 7:05,stray"quote,1,2',
    '1,id_1,2/9/2024 7:05,"closed"early,1,2',
    '1,id_1,2/9/2024 7:05,"cut off',
    "",
    None,
]
JSON_BODIES = [
    _status_json(),
    _status_json(
        favorite_count=2**63 - 1,
        retweet_count=None,
        user={"screen_name": "Ada_HQ"},
        retweeted_status={},
    ),
    _status_json(
        id=-5,
        full_text=None,
        user={"screen_name": 5},
        retweeted_status=None,
        other=[{"id": "x"}],
    ),
    _status_json(
        full_text="",
        user="nobody",
        retweeted_status=False,
        created_at="2024-02-29T23:59:59Z",
    ),
    f" {_status_json(user=[1])} ",
    _status_json(id=str(FIRST_ID)),
    _status_json(id=1.0),
    _status_json(id=2**63),
    _status_json(id=None),
    _status_json(id=True),
    _status_json(full_text=5),
    _status_json(full_text={"a": 1}),
    _status_json(favorite_count="5"),
    _status_json(retweet_count=1.5),
    _status_json(created_at="2024-02-30T07:05:00Z"),
    _status_json(created_at="2024-02-09T07:05:00"),
    _status_json(created_at="2024-02-09T24:05:00Z"),
    _status_json(created_at="2024-02-09T07:05:61Z"),
    _status_json(created_at=5),
    _status_json() + _status_json(),
    _status_json() + "," + _status_json(),
    _status_json() + "]",
    _status_json()[:-1],
    _status_json().replace('"', "'"),
    f"[{_status_json()}]",
    "null",
    "5",
    "",
    None,
]


def _landed_records() -> list[tuple]:
    records = [
        (file_name, body) for file_name in ("a.csv", "b.csv") for body in CSV_BODIES
    ]
    records += [("c.jsonl", body) for body in JSON_BODIES] + [
        ("notes.txt", "x"),
        ("D.CSV", CSV_BODIES[1]),
    ]
    return [(index, *record) for index, record in enumerate(records)]


def _post_labels(row_ids: list[int]) -> list[tuple]:
    def make_annotation(label):
        return {
            "result": label,
            "rater": "rater",
            "confidence": _random_choice([None, 0.5]),
        }

    valid_annotations = [
        [make_annotation("positive")],
        [make_annotation("negative"), make_annotation("positive")],
        [make_annotation("neutral"), None],
    ]
    invalid_annotations = [
        None,
        [],
        [None, make_annotation("positive")],
        [make_annotation(None), make_annotation("negative")],
        [make_annotation("Positive")],
    ]
    return [
        (
            row_id,
            _random_choice([False, False, True]),
            _random_choice(valid_annotations * 3 + invalid_annotations),
        )
        for row_id in [-1, *row_ids]
    ]


_POSTS = _stored_posts()

EDGE_CASE_ROWS = {
    "stored_posts": _POSTS,
    "public_posts": _public_posts(),
    "timeline_posts": _timeline_posts(),
    "account_snapshots": _account_snapshots(),
    "landed_records": _landed_records(),
    "post_labels": _post_labels([post[0] for post in _POSTS[::2]]),
    "candidates": [
        ("ada", "Ada  QUILL ada"),
        ("bo", "bo ürn"),
        ("quill", "quill"),
        ("wordless", " !? "),
    ],
    "tracked_accounts": [
        ("ada_hq", "ada", _post_id(41)),
        ("ADA_HQ", "ada", None),
        ("Bo-Team", "bo", _post_id(2)),
        (" bo-team", "bo", 1),
        ("absent", "nobody", None),
    ],
    "lemmas": [
        ("votes", "vote"),
        ("counted", "count"),
        ("count", "tally"),
        ("was", "be"),
        ("taxes", "tax"),
    ],
    "word_tags": [
        ("big", "JJ"),
        ("great", "JJ"),
        ("the", "DT"),
        ("be", "VB"),
        ("ada", "NNP"),
        ("walking", "NN"),
    ],
    "lexicon": [
        ("good", 1),
        ("great", 3),
        ("win", 2),
        ("bad", -1),
        ("meh", 0),
        ("no", -1),
    ],
    "stop_words": [
        ("the",),
        ("the",),
        ("of",),
        ("a",),
        ("be",),
        ("not",),
        ("no",),
        ("don't",),
    ],
}
