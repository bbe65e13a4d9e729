"""A complete dataset of edge-case rows. All names, texts and malformed records are synthetic."""

import json
import random
from datetime import datetime, timedelta

from branchvoice import schemas

_pick = random.Random(7).choice

_BANKS = [
    "Banque Orvanelle",
    "Banque Orvanelle ",
    "banque orvanelle",
    "Crédit Tessavir",
    "",
    None,
]
# Decomposed accents, and two names whose order by code point differs from their order in UTF-16.
_BANKS += ["Cre\u0301dit Tessavir", "\uff21 Bank", "\U0001f3e6 Bank"]
_PLACE_IDS = ["pa", "pA", "pb", "pc", "", None]
_LOCATIONS = ["1 Rue Basse, Nulpart", '2 Avenue "Haute"', "", None]
_TEXTS = [
    "Don't PANIC!! The staff is good, good.",
    "dont panic the staff is GOOD good",
    "Service très lent\u00a0; accueil horrible\u202f!",
    "الموظف كان سريع جدا",
    "Die Straße ist groß und der Schalter gut",
    "fine awful average",
    "line one\r\nline two\rline three\n",
    'a "quoted", back\\slash \\" text',
    " the of and ",
    "\t",
    "",
    "NA",
    "👍👍👍 12345",
    "ok",
    "slow queue, friendly staff. " * 500,
    None,
]
_RATINGS = [1.0, 2.5, 5.0, 5.0, 0.0, None]
_EPOCH = datetime(1970, 1, 1)
_DATES = [
    _EPOCH,
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2023, 1, 1),
    # This time doesn't exist in the time zone of the test session.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    None,
]
_TIMES = [(date - _EPOCH) // timedelta(seconds=1) for date in _DATES if date]
_TIMES += [-86_400, 4_102_444_800, None]


def _random_labels() -> dict:
    return {
        "language": _pick(["en", "fr", "ar", "FR", "unknown", "", None, None]),
        "sentiment": _pick(
            ["Positive", "Negative", "Neutral", "positive", "", None, None]
        ),
        "topic": _pick(["staff, good, panic", "lent, accueil, service", "", None]),
    }


def _random_review() -> dict:
    bank = _pick(_BANKS)
    return {
        "place_id": _pick(_PLACE_IDS),
        "bank_name": bank,
        "branch_name": _pick([f"{bank} Branch", f"{bank} Annex", None]),
        "location": _pick(_LOCATIONS),
        "review_text": _pick(_TEXTS),
        "rating": _pick(_RATINGS),
        "review_date": _pick(_DATES),
    }


_HOT_REVIEW = {
    "place_id": "pa",
    "bank_name": "Banque Orvanelle",
    "branch_name": "Banque Orvanelle Branch",
    "location": None,
    "review_text": "ok",
    "rating": 5.0,
    "review_date": datetime(2023, 1, 1),
}
_RANDOM_REVIEWS = [_random_review() for _ in range(110)]
_TEXT_VARIANTS = [
    _HOT_REVIEW | {"review_text": text} for text in ("OK!", "the ok", "", "\t", None)
]
# A third of all rows are duplicates of one review. Two rows are null in every column but the id.
_REVIEWS = [
    *_RANDOM_REVIEWS,
    *_RANDOM_REVIEWS[:15],
    *_TEXT_VARIANTS,
    *[_HOT_REVIEW] * 66,
]
_RAW = [{}, {}, *(review | _random_labels() for review in _REVIEWS)]
_IDS = random.Random(7).sample(range(-20, 600), len(_RAW))

_GRID = [
    (1, 10.0, 10.0),
    (2, 10.5, 10.0),
    (4, 10.0, 10.0),
    (7, 0.0, 179.9),
    (9, 89.9, 0.0),
]
_PLACES = [
    ("pa", "Between points", 10.25, 10.0, ["bank", "bank", None]),
    ("pA", None, 10.0, 10.0, ["finance", "bank"]),
    ("pb", "Across the date line", 0.0, -179.9, ["bank"]),
    ("pc", "Across the pole", 89.9, 180.0, ["bank"]),
    ("pd", "Never fetched", 11.1, 10.0, ["bank"]),
    ("pe", "Just out of range", 11.13, 10.0, ["bank"]),
    ("pf", "Equally far from two", 0.0, 0.0, ["bank"]),
    ("pg", "Far side", -60.0, -100.0, ["bank"]),
    ("ph", "Half located", 10.0, None, ["bank"]),
    ("pi", "Not a bank", 10.0, 10.0, ["Bank", "food_bank", None]),
    ("pj", "No types", 10.0, 10.0, None),
    ("pk", "Last fetch failed", 10.0, 10.1, ["bank"]),
    ("", "Empty id", 10.0, 9.9, ["bank"]),
]


def _random_review_entry() -> dict | None:
    entry = {"text": _pick(_TEXTS), "rating": _pick(_RATINGS), "time": _pick(_TIMES)}
    return _pick([entry] * 8 + [None])


def _random_fetch(fetch_id: int) -> tuple:
    fetched_at = datetime(2025, 6, _pick([8, 9, 10]), _pick([0, 23]), 30)
    entries = _pick([[_random_review_entry() for _ in range(6)]] * 8 + [[], None])
    return (
        fetch_id,
        _pick(_PLACE_IDS[:-1]),
        fetched_at,
        _pick(_BANKS),
        _pick(_LOCATIONS),
        entries,
    )


_FETCHES = [_random_fetch(fetch_id) for fetch_id in range(1, 31)]
_FETCHES += [
    (
        40,
        "pk",
        datetime(2025, 6, 8),
        "K",
        "Rue K",
        [{"text": "old", "rating": 1.0, "time": 5}],
    ),
    (41, "pk", datetime(2025, 6, 12), None, None, None),
    *_FETCHES[:4],
    *[_FETCHES[4]] * 15,
]


def _build_response_body(*entries, **overrides) -> str:
    return json.dumps(
        {"status": "OK", "result": {"name": "É", "reviews": entries} | overrides}
    )


_RESPONSE_BODIES = [
    _build_response_body(
        {"text": "très 👍", "rating": 4, "time": 1}, None, {}, {"rating": 4.35, "x": []}
    ),
    _build_response_body(
        {"text": None, "rating": None, "time": None}, formatted_address="1 Rue"
    ),
    json.dumps(
        {"extra": 1, "result": {"reviews": [{"time": -1}]}, "status": "OK"}, indent=2
    ),
    _build_response_body(),
    _build_response_body(reviews=None, name=None),
    _build_response_body({"rating": "five"}),
    _build_response_body({"rating": "4"}),
    _build_response_body({"rating": True}),
    _build_response_body({"text": 5}),
    _build_response_body({"text": {"a": 1}}),
    _build_response_body({"time": 1.0}),
    _build_response_body({"time": "1"}),
    _build_response_body("entry"),
    _build_response_body([]),
    _build_response_body(name=7),
    _build_response_body(formatted_address=["1 Rue"]),
    _build_response_body(reviews={}),
    _build_response_body(reviews=""),
    _build_response_body({"text": "cut short", "time": 1})[:-2],
    _build_response_body() + " trailing",
    _build_response_body() + _build_response_body(),
    f"[{_build_response_body()}]",
    '{"status": "OK"}',
    '{"status": "OK", "result": []}',
    '{"status": "ok", "result": {"name": "A", "reviews": [{"time": 1}]}}',
    '{"status": "OVER_QUERY_LIMIT", "result": {"name": 1}}',
    '{"status": 200}',
    '{"status": null}',
    "{'status': 'OK'}",
    "<html>502</html>",
    *["{}", "[]", "null", "12", '"OK"', "", " ", None],
]

_VALID_LINE_TEMPLATE = "pz,Z,Z Branch,Rue Z,{},{},{}"
_CSV_LINES = [
    "pa,Banque Orvanelle,Banque Orvanelle Branch,NA,ok,5,2023-01-01 00:00:00",
    ",,,,,,",
    '"","NA","null",None,"#N/A N/A","nan","<NA>"',
    'pz, Z ,"Z, ""the"" Branch","""","two\r\nlines\\",-1.50,"2024-03-10 02:30:00"',
    *(
        _VALID_LINE_TEMPLATE.format(text, 4, "2019-02-28 10:00:00")
        for text in ("good", "good", " NA", "na")
    ),
    _VALID_LINE_TEMPLATE.format(
        '"' + 'long ""text"", ' * 3000 + '"', 10, "1970-01-01 00:00:00"
    ),
    *(
        _VALID_LINE_TEMPLATE.format("awful", rating, "bad too")
        for rating in (
            "five",
            '"4,5"',
            "1e1",
            "4.",
            ".5",
            "+4",
            " 4",
            '"4\n"',
            "٤",
            "Infinity",
        )
    ),
    *(
        _VALID_LINE_TEMPLATE.format("fine", 3, date)
        for date in (
            "2023-02-29 10:00:00",
            "2023-01-01 24:00:00",
            "2023-01-01 10:00:60",
            "2023-1-01 10:00:00",
            "2023-01-01T10:00:00",
            "2023-01-01 10:00:00.5",
            "2023-01-01 10:00:00 ",
            "2023-01-01",
        )
    ),
    *(
        _VALID_LINE_TEMPLATE.format(text, 3, "")
        for text in (
            'stray " quote',
            '"closed" early',
            '"never closed',
            "eight,fields",
            "a\nb",
        )
    ),
    "only,six,fields,,,",
    "",
]
_LANDING += [("no header.csv", 12, _VALID_LINE_TEMPLATE.format("slow", "", ""))]

_MEMBERS = [
    ("bank", 3, "Banque Orvanelle"),
    ("bank", 3, "Banque Orvanelle"),
    ("bank", 9, "Banque Orvanelle"),
    ("bank", None, "Banque Orvanelle"),
    ("bank", 3, "Retired"),
    ("bank", None, "Crédit Tessavir"),
    ("bank", 5, ""),
    ("bank", 6, None),
    ("bank", None, None),
    ("branch", -4, "Banque Orvanelle Branch"),
    ("sentiment", 1, "Positive"),
    ("sentiment", 2, "Positive"),
    ("sentiment", 2, None),
    ("region", 7, "North"),
    ("region", 7, "North"),
]
_FACTS = [
    {"review_id": 3 * index}
    | {name: review.get(name) for name in schemas.FACT_NATURAL_KEY}
    | {name: _pick([1, 2, 3, 5, 6, 7, 9, -4, None]) for name in schemas.DIMENSION_IDS}
    for index, review in enumerate(
        [{}, *_RANDOM_REVIEWS[5:40], *_RANDOM_REVIEWS[5:9], {"place_id": "gone"}]
    )
]

_STOP_WORDS = [
    (word, "en") for word in ("the", "the", "of", "and", "is", "a", "don't", "Ok", "")
]
_STOP_WORDS += [("très", "fr"), ("a", "fr"), ("كان", "ar"), ("it's \\ ${odd}", "o'dd")]
_LEXICON = [
    *[("good", 0.7), ("good", 0.7), ("good", -0.2), ("Good", -1.0), ("not good", -0.5)],
    *[("fine", 0.1), ("average", 0.2), ("awful", -0.3), ("ok", 0.0), ("the", 1.0)],
    *[
        ("lent", -0.9),
        ("horrible", -0.45),
        ("slow", -0.3),
        ("friendly", 0.4),
        ("non", -0.1),
    ],
]
_LANGUAGE_SAMPLES = [
    ("en", "The staff is friendly and the queue is slow."),
    ("en", "The staff is friendly and the queue is slow."),
    ("fr", "Le service est très lent, l'accueil horrible 👍👍👍"),
    ("ar", "الموظف كان سريع"),
    ("de", "Die Straße ist groß"),
    # Two languages with the same profile always tie.
    ("DE", "Die Straße ist groß"),
    ("es", "sí"),
    ("es", None),
    (None, "A sample without a label"),
]
