"""Spelling variants against brute force on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from listpulse.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def plain_forms(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def occurrences(spark, counts: dict[str, int]):
    return spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)], "word string")


def test_forms_match_brute_force(spark):
    draw = random.Random(1)
    counts: Counter[str] = Counter()
    for _ in range(12):
        stem = "".join(draw.choices("abé", k=draw.randint(7, 10)))
        for _ in range(40):
            word = list(stem)
            for _ in range(draw.choice((0, 1, 1, 2))):
                at = draw.randrange(len(word))
                word[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "b", "é", "ab"])
            if len(word) >= 7:
                counts["".join(word)] = draw.choice((2, 2, 3, 25, 40, 300))
    expected = plain_forms(counts)
    assert sum(row[1] is not None for row in expected) > 50 and any(row[2] != (row[1] or row[0]) for row in expected)
    rows = [tuple(r) for r in spelling_variants.spelling_forms(occurrences(spark, counts)).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_runs_of_equal_letters_count_once(spark):
    counts = {"aaaaaaa": 2, "aaaaaaaa": 30, "baaaaaaa": 3, "aaaaaaab": 3}
    rows = {tuple(r) for r in spelling_variants.spelling_forms(occurrences(spark, counts)).collect()}
    assert rows == plain_forms(counts)


def test_rare_short_and_missing_words_are_left_out(spark):
    words = spark.createDataFrame([("seldom1",), ("little",), ("little",), (None,), (None,), ("letters",), ("letters",)], "word string")
    rows = [tuple(r) for r in spelling_variants.spelling_forms(words).collect()]
    assert rows == [("letters", None, "letters", 2, 0, None)]
    assert spelling_variants.spelling_forms(words.limit(0)).count() == 0


def test_very_long_words(spark):
    long = "ab" * 40_000
    counts = {long: 20, long[:-1]: 2, long + "c": 2}
    rows = {r["word"]: (r["form"], r["n_near"]) for r in spelling_variants.spelling_forms(occurrences(spark, counts)).collect()}
    assert rows == {long: (None, 2), long[:-1]: (long, 1), long + "c": (long, 1)}


def test_letter_runs_of_odd_documents(docs_of, odd_docs):
    docs = docs_of(["Straßen-Bahnhöfe, ÉCLAIRS! x1 shortly", None, "", "snake_cased×words"])
    runs = {tuple(r) for r in spelling_variants.letter_runs(docs).collect()}
    assert runs == {(0, "bahnhöfe"), (0, "straßen"), (0, "shortly"), (0, "Éclairs"), (3, "cased×words")}
    assert spelling_variants.letter_runs(odd_docs).count() == 0


def test_trie_nodes_are_shared_by_equal_beginnings():
    words = ["banana", "bandit", "b"]
    letters = np.array([ord(c) for c in "".join(words)], np.uint64)
    nodes = spelling_variants.trie_nodes(letters, np.array([6, 6, 1]), np.uint64(7))
    one, other, short = nodes[:7], nodes[7:14], nodes[14:]
    assert (one[:4] == other[:4]).all() and not set(one[4:]) & set(other[4:]) and (short == one[:2]).all()
    assert len(spelling_variants.trie_nodes(letters[:0], np.zeros(0, np.int64), np.uint64(7))) == 0
