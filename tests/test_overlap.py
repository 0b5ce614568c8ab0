"""Shared subscribers per list pair and clusters of lists, against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from listpulse.operators import components, overlap
from rows import table

VERIFIED = dt.datetime(2026, 1, 1)


def _random_rows(seed: int):
    """Made-up memberships with repeats, NULLs, unverified and malformed addresses."""
    rng = random.Random(seed)
    lists = ["a", "B", "b", "é", "ß", "z z", "list-7", "Ω", "a\n", "ab"]
    emails = [f"u{i}@x.org" for i in range(30)] + ["U0@x.org", "bad@host", "x@y.", "sp ace@x.io", "ünï@x.de"]
    address = []
    for i, e in enumerate(emails):
        address.append({"id": i, "email": e, "verified_on": None if i % 11 == 5 else VERIFIED})
    address.append({"id": 99, "email": None, "verified_on": VERIFIED})
    membership = []
    for k in range(220):
        membership.append({
            "id": k,
            "list_id": rng.choice(lists + [None]),
            "role": rng.choice([1, 1, 1, 2]),
            "address_id": rng.choice(list(range(len(emails))) + [None, 99, 1234]),
            "total_warnings_sent": 0,
        })
    # A heavy subscriber on every list, listed twice.
    for k, name in enumerate(lists * 2):
        membership.append({"id": 1000 + k, "list_id": name, "role": 1, "address_id": 0, "total_warnings_sent": 0})
    return membership, address


def _brute_pairs(membership, address):
    by_id = {a["id"]: a for a in address}
    on = defaultdict(set)
    for m in membership:
        a = by_id.get(m["address_id"])
        if m["role"] != 1 or a is None or a["verified_on"] is None or m["list_id"] is None:
            continue
        e = a["email"]
        if e is None or "@" not in e or "." not in e[e.index("@") + 2:]:
            continue
        on[e].add(m["list_id"])
    shared = defaultdict(int)
    for ls in on.values():
        for x, y in itertools.combinations(sorted(ls, key=lambda s: s.encode()), 2):
            shared[(x, y)] += 1
    return dict(shared), {l for ls in on.values() for l in ls}


@pytest.mark.parametrize("n_blocks", [1, 3, 32])
@pytest.mark.parametrize("seed", [1, 2])
def test_pairs_match_brute_force(spark, seed, n_blocks):
    membership, address = _random_rows(seed)
    got = overlap.list_overlap_pairs(table(spark, "membership", membership), table(spark, "address", address), n_blocks)
    expected, _ = _brute_pairs(membership, address)
    rows = got.collect()
    assert len(rows) == len(expected)
    assert {(r["list_a"], r["list_b"]): r["shared"] for r in rows} == expected
    assert got.columns == ["list_a", "list_b", "shared"]


def test_pairs_of_nothing(spark):
    got = overlap.list_overlap_pairs(table(spark, "membership", []), table(spark, "address", []))
    assert got.collect() == []


def test_a_subscriber_on_many_lists(spark):
    """Every pair of 300 lists is found once, without Python workers."""
    names = [f"l{i:03d}" for i in range(300)]
    membership, address = _cluster_rows({tuple(names): 2})
    got = overlap.list_overlap_pairs(table(spark, "membership", membership), table(spark, "address", address))
    assert {(r["list_a"], r["list_b"], r["shared"]) for r in got.collect()} == {(a, b, 2) for a, b in itertools.combinations(names, 2)}
    assert "Arrow" not in got._jdf.queryExecution().toString() and "Python" not in got._jdf.queryExecution().toString()


def _cluster_rows(groups: dict[tuple[str, ...], int]):
    """Made-up subscribers: for each tuple of lists, that many e-mails on all of them."""
    membership, address = [], []
    for lists, n in groups.items():
        for _ in range(n):
            i = len(address)
            address.append({"id": i, "email": f"s{i}@lists.example", "verified_on": VERIFIED})
            for name in lists:
                membership.append({"id": len(membership), "list_id": name, "role": 1, "address_id": i, "total_warnings_sent": 0})
    return membership, address


def test_components_follow_links_of_at_least_min_shared(spark):
    membership, address = _cluster_rows({
        ("m", "k"): 25,        # linked
        ("k", "e"): 30,        # linked: m, k, e in one cluster through k
        ("x", "y"): 24,        # one short of a link
        ("y",): 5,
        ("w", "v"): 20, ("v", "w", "u"): 5,   # w-v reach 25 only together; u shares 5
        ("solo",): 3,
    })
    got = overlap.list_overlap_components(
        table(spark, "membership", membership), table(spark, "address", address), min_shared=25
    )
    rows = {r["list_id"]: (r["component"], r["size"]) for r in got.collect()}
    assert rows == {
        "e": ("e", 3), "k": ("e", 3), "m": ("e", 3),
        "x": ("x", 1), "y": ("y", 1),
        "v": ("v", 2), "w": ("v", 2), "u": ("u", 1),
        "solo": ("solo", 1),
    }


def test_long_chain_is_one_component(spark):
    """A path of links, numbered so labels must travel the whole chain."""
    names = [f"n{i:02d}" for i in range(24)]
    order = names[::2] + names[1::2][::-1]
    membership, address = _cluster_rows({(order[i], order[i + 1]): 2 for i in range(len(order) - 1)})
    got = overlap.list_overlap_components(
        table(spark, "membership", membership), table(spark, "address", address), min_shared=2
    )
    assert {(r["component"], r["size"]) for r in got.collect()} == {("n00", 24)}


def test_labels_of_a_shuffled_path_settle_in_few_rounds(spark, monkeypatch):
    """A path whose ids are in random order: label spreading alone would need a round per hop."""
    names = [f"p{i:03d}" for i in random.Random(5).sample(range(300), 300)]
    links = spark.createDataFrame(list(zip(names, names[1:])), "list_a string, list_b string")
    rounds = []
    large_star = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: rounds.append(1) or large_star(e))
    got = {r["node"]: r["component"] for r in components.connected_components(links, "list_a", "list_b").collect()}
    assert got == {n: "p000" for n in names}
    assert len(rounds) <= 20
