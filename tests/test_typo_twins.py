"""Typo twins against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random

from rows import table

from listpulse.operators.typo_twins import SMALL_GROUP, block_entries, typo_twins

VERIFIED = dt.datetime(2026, 1, 1)


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_twins_match_all_pairs(spark):
    draw = random.Random(4)
    rows = [{"id": 1, "email": None}, {"id": 2, "email": ""}, {"id": 3, "email": "x"}, {"id": 4, "email": "ÉA@b", "verified_on": VERIFIED}]
    for i in range(2000):
        email = "".join(draw.choices("aabB1é", k=draw.randint(2, 5))) + draw.choice(("@x.org", "@xx.org", "@y.org"))
        rows.append({"id": 10 + i, "email": email, "verified_on": draw.choice((None, None, VERIFIED))})
    verified: dict[str, bool] = {}
    for row in rows:
        if row["email"] is not None:
            email = row["email"].lower()
            verified[email] = verified.get(email, False) or row.get("verified_on") is not None
    texts = sorted(verified)
    expected = {(a, b, verified[a], verified[b]) for i, a in enumerate(texts) for b in texts[i + 1 :] if _near(a, b)}
    found = [tuple(r) for r in typo_twins(table(spark, "address", rows)).collect()]
    assert len(found) == len(expected) > 500 and set(found) == expected


def test_twins_among_many_alike(spark):
    """More texts than a small group has differ in one block only."""
    emails = [f"{a}{b}{c}same.name.for.all@lists.example.org" for a in "abcdef" for b in "abcdef" for c in ("", *"abcdef")]
    assert len(emails) > 2 * SMALL_GROUP
    found = [(r["email"], r["twin"]) for r in typo_twins(table(spark, "address", [{"id": i, "email": e} for i, e in enumerate(emails)])).collect()]
    texts = sorted(emails)
    assert sorted(found) == [(a, b) for i, a in enumerate(texts) for b in texts[i + 1 :] if _near(a, b)]


def test_long_texts_have_few_entries(spark):
    texts = spark.createDataFrame([("a.very.long.name.of.a.subscriber@lists.example.org", True)], "email string, verified boolean")
    assert block_entries(texts).count() <= 8
