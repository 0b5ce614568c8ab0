"""SimHash fingerprints and their components against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from corpus_text import prose

from listpulse.llm import simhash_groups


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int]) -> list[int]:
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for a in range(len(prints)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 4 and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_groups_match_brute_force(docs_of):
    base = [prose(i, 200).split() for i in range(8)]
    texts = []
    for i in range(120):
        words = list(base[i % 8])
        for at in random.Random(i).sample(range(200), i % 5):
            words[at] = f"New{i}"
        texts.append(" ".join(words))
    texts += ["", None, " \n", "one", "ONE", "one two three", "ÉTÉ  a\tb c d", "Été a b c d", texts[3], texts[3].upper()]
    found = {r["doc_id"]: r for r in simhash_groups.simhash_groups(docs_of(texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    expected = plain_components(prints)
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert len(set(expected)) < len(set(prints))


@pytest.mark.parametrize("cell_size", [simhash_groups.CELL_SIZE, 40])
def test_links_connect_all_near_fingerprints(spark, cell_size):
    """Many fingerprints around few centres; with small cells every common segment is split."""
    draw = random.Random(5)
    prints = []
    for centre in [0, (1 << 64) - 1, *(draw.getrandbits(64) for _ in range(4))]:
        for _ in range(60):
            value = centre
            for bit in draw.sample(range(64), draw.randint(0, 5)):
                value ^= 1 << bit
            prints.append(value)
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash_groups.fingerprint_links(rows, cell_size).collect()
    place = {v: i for i, v in enumerate(signed)}
    label = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            label[place[a]] = label[place[b]] = min(label[place[a]], label[place[b]])
    assert label == plain_components(prints)


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    text = prose(3, 5_000) + " " + "x" * 3_000 + "\n" + prose(4, 50)
    whole = simhash_groups.fingerprint(text)
    monkeypatch.setattr(simhash_groups, "TEXT_BLOCK", 700)
    assert simhash_groups.fingerprint(text) == whole == plain_fingerprint(text)


def test_odd_documents(odd_docs):
    rows = simhash_groups.simhash_groups(odd_docs).collect()
    assert len(rows) == 9
    assert {r["component_id"] for r in rows if r["fingerprint"] == "0" * 16} == {1}
    by_id = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert by_id == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}
    empty = simhash_groups.simhash_groups(odd_docs.limit(0))
    assert empty.columns == ["doc_id", "fingerprint", "component_id"] and empty.count() == 0


def test_rows_without_any_id(docs_of):
    rows = simhash_groups.simhash_groups(docs_of([(None, "some words of a text"), (7, "other words of quite another text")])).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {None: None, 7: 7}
