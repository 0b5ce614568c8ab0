"""Bans that apply to present members, literal ones and regular expressions of any form."""

from __future__ import annotations

import re

from listpulse.operators import bounces
from rows import table

# Made-up addresses and ban rules.
ADDRESSES = ["Spam@Evil.com", "ok@good.org", "x1@evil.com", "bob@corp.example", "eve@corp.example", "a@b.c", "ünï@x.de", "Üb@x.de", "bb@x.de", "k@Kelvin.de"]
BANS = [
    (1, "^.*@evil\\.com", None),
    (2, "^bob@.*", "dev"),
    (3, "^.*@corp\\.example", "news"),
    (4, "^(a|z)@b\\.c", None),
    (5, "^ü.*", None),
    (6, "^nomatch@.*", None),
    (7, "ok@GOOD.org", None),
    (8, "^.*@evil\\.com", "dev"),
    (9, "^(a)(b)?@never\\.de", None),
    (10, "^(b)\\1@x\\.de", None),
    (11, "^(?P<same>o)k@.*", None),
    (12, "^(?P<same>e)ve@corp\\.example$", None),
    (13, "^x1@evil\\.com|ok@good\\.org", "news"),
    (14, "^.@kelvin\\.de", None),
    # A text that is no pattern matches nothing, and stops no other ban.
    (15, "^[a-z", None),
    (16, "^(?P<first_letter>b).*@x\\.de", None),
    # What is optional or repeated is no beginning that an address must have.
    (17, "^okz*@good\\.org", None),
    (18, "^bz?ob@.*", "news"),
    (19, "^x{0,1}1*@.*|^a@b\\.c", None),
    (20, "^OK@g.*", None),
    (21, "^\\w+@corp\\.example", None),
    (21, "^bob@corp\\.example", None),
]
UNREADABLE = {15}
MEMBERS = [(10 + i, lst, i) for i in range(len(ADDRESSES)) for lst in ("dev", "news")]


def _expected():
    out = set()
    for mid, lst, aid in MEMBERS:
        email = ADDRESSES[aid]
        for bid, rule, ban_list in BANS:
            if bid in UNREADABLE or ban_list is not None and ban_list != lst:
                continue
            if rule.startswith("^"):
                hit = re.fullmatch(rule, email, re.IGNORECASE) is not None
            else:
                hit = rule.lower() == email.lower()
            if hit:
                out.add((mid, bid, lst, email))
    return out


def test_bans_match_brute_force(spark):
    membership = table(spark, "membership", [{"id": m, "list_id": l, "address_id": a, "role": 1} for m, l, a in MEMBERS])
    address = table(spark, "address", [{"id": i, "email": e} for i, e in enumerate(ADDRESSES)])
    ban = table(spark, "ban", [{"id": b, "email": e, "list_id": l} for b, e, l in BANS])
    got = {tuple(r) for r in bounces.banned_members_present(membership, address, ban).collect()}
    assert got == _expected()


def test_no_regex_bans(spark):
    membership = table(spark, "membership", [{"id": 1, "list_id": "dev", "address_id": 0, "role": 1}])
    address = table(spark, "address", [{"id": 0, "email": "ok@good.org"}])
    ban = table(spark, "ban", [{"id": 7, "email": "OK@good.org", "list_id": None}])
    assert [tuple(r) for r in bounces.banned_members_present(membership, address, ban).collect()] == [
        (1, 7, "dev", "ok@good.org")
    ]


def test_patterns_meet_few_addresses(spark, capsys):
    """Patterns of one large domain are joined by the beginning of the name, too."""
    address = table(spark, "address", [{"id": i, "email": f"user{i}@big.example"} for i in range(50)])
    ban = table(spark, "ban", [{"id": i, "email": f"^user{i}@big\\.example$", "list_id": None} for i in range(50)])
    membership = table(spark, "membership", [{"id": i, "list_id": "dev", "address_id": i, "role": 1} for i in range(50)])
    found = bounces.banned_members_present(membership, address, ban)
    assert {(r["membership_id"], r["ban_id"]) for r in found.collect()} == {(i, i) for i in range(50)}
    found.explain()
    assert re.search(r"Join \[by_domain#\d+, size#\d+, domain#\d+, start#\d+\]", capsys.readouterr().out)
