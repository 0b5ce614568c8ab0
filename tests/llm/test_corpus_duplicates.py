"""Near duplicates, repeated passages and benchmark leaks against brute force on small rows."""

from __future__ import annotations

import difflib
import hashlib
import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest
from corpus_text import prose

from listpulse.llm import decontamination, near_duplicates, text_arrays


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def edited(text: str, seed: int, n: int) -> str:
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), n):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def test_shingles_ignore_case_and_marks():
    one, _ = text_arrays.shingles(["One, two three-four FIVE six"])
    many, bounds = text_arrays.shingles(["one two", "", "one two three four five six!", "x"])
    assert bounds.tolist() == [0, 0, 0, 2, 2] and (many == one).all() and len(set(one.tolist())) == 2


# --- near duplicates ----------------------------------------------------------

def aligned_share(one: list[str], other: list[str]) -> float:
    """Words in the longest common subsequence as a share of all, by the plain table."""
    row = [0] * (len(other) + 1)
    for word in one:
        above = row[:]
        for i, candidate in enumerate(other, 1):
            row[i] = above[i - 1] + 1 if word == candidate else max(above[i], row[i - 1])
    return row[-1] / max(len(one) + len(other) - row[-1], 1)


def test_classes_match_brute_force(docs_of):
    base = [prose(i, 160) for i in range(6)]
    texts = [edited(base[i % 6], i, i % 7 * 2) for i in range(60)] + base + ["few words", "few words", "few words more"]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs_of(texts)).collect()}
    split = [re.findall(r"\w+", text) for text in texts]
    links = [
        (a, b)
        for a in range(len(texts))
        for b in range(a)
        if texts[a] == texts[b] or (shingle_set(texts[a]) & shingle_set(texts[b]) and aligned_share(split[a], split[b]) >= 0.8)
    ]
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    assert found == dict(enumerate(label))


def test_links_within_one_template(docs_of):
    template = prose(1, 400).split()

    def filled(first: int, second: int) -> str:
        parts = [f"one{first}x{i}" for i in range(26)], [f"two{second}x{i}" for i in range(26)]
        return " ".join([*template[:200], *parts[0], *template[200:], *parts[1]])

    # Texts of one pair share one filling; all others lie just under the least similarity.
    texts = [filled(i // 2, i) for i in range(240)]
    assert aligned_share(texts[0].split(), texts[1].split()) > 0.8 > aligned_share(texts[0].split(), texts[2].split()) > 0.79
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs_of(texts)).collect()}
    assert found == {i: i - i % 2 for i in range(240)}


def test_near_copies_of_a_corpus_share_a_class(spark, data_root):
    """Pairs are found by comparing the words of all texts, without shingles."""
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    rows = docs.where("text IS NOT NULL").select("doc_id", "text").collect()
    split = [re.findall(r"\w+", r["text"].lower()) for r in rows]
    # Words in common cannot outnumber those in common by their checksums.
    counts = np.array([np.bincount([zlib.crc32(w.encode()) % 512 for w in words], minlength=512) for words in split])
    sizes = counts.sum(axis=1)
    alike = []
    for i in range(len(rows)):
        most = 2 * np.minimum(counts[i], counts[i + 1 :]).sum(axis=1) / np.maximum(sizes[i] + sizes[i + 1 :], 1)
        for j in np.flatnonzero(most >= 0.9) + i + 1:
            if difflib.SequenceMatcher(None, split[i], split[j], autojunk=False).ratio() >= 0.9:
                alike.append(classes[rows[i]["doc_id"]] == classes[rows[j]["doc_id"]])
    assert len(alike) > 50 and sum(alike) >= 0.9 * len(alike)


def test_driver_holds_no_table_of_the_corpus(spark, docs_of, capsys):
    """Ids and texts are joined by sorting, however small their files look."""
    texts = docs_of([prose(1), edited(prose(1), 1, 2), prose(2)])
    near_duplicates.near_duplicates(texts).explain()
    near_duplicates.keep_one_of_each(texts).explain()
    groups = spark.createDataFrame([(1, 1, 2), (1, 2, 2)], "key long, member long, agreement long")
    links = spark.createDataFrame([(1, 2)], "a long, b long")
    near_duplicates.next_centres(groups, groups.selectExpr("key", "member AS b"), links).explain()
    near_duplicates.unsettled_texts(groups, links).explain()
    near_duplicates.rare_pairs(spark.createDataFrame([(1, 1, prose(1))], "member long, component long, text string")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_similarity_needs_the_order():
    def wording(places) -> near_duplicates.Wording:
        return next(near_duplicates.wordings([" ".join(f"w{i}" for i in places)]))

    whole = wording(range(200))
    assert near_duplicates.similarity(whole, whole) == 1
    assert near_duplicates.similarity(whole, wording([*range(100, 200), *range(100)])) == 0
    assert near_duplicates.similarity(whole, wording(range(20, 200))) == pytest.approx(0.9)
    # Every tenth word differs.
    assert near_duplicates.similarity(whole, wording([i if i % 10 else i + 1000 for i in range(200)])) == pytest.approx(180 / 220)
    assert near_duplicates.similarity(wording([]), wording([])) == 0


@pytest.mark.parametrize("seed", range(5))
def test_similarity_matches_the_plain_table(seed):
    """Short texts of few different words, so that words repeat; phrases seldom do."""
    rng = random.Random(seed)
    for _ in range(60):
        one = rng.choices(string.ascii_lowercase, k=60)
        other = [w for w in one if rng.random() > 0.05]
        for _ in range(rng.randrange(4)):
            other.insert(rng.randrange(len(other)), rng.choice(string.ascii_lowercase))
        got = near_duplicates.similarity(*near_duplicates.wordings([" ".join(one), " ".join(other)]))
        share = aligned_share(one, other)
        assert got <= share + 1e-9
        assert got >= share - 0.05 or share < 0.85


def test_near_duplicates_of_odd_documents(odd_docs):
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5}
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 0, 1, 3, 4, 5] and kept.columns == odd_docs.columns
    assert near_duplicates.keep_one_of_each(odd_docs.limit(0)).count() == 0


# --- repeated passages --------------------------------------------------------


# --- benchmark leaks ----------------------------------------------------------

def test_leaks_match_exact_containment(spark, docs_of, monkeypatch):
    items = [prose(1000 + i, n) for i, n in enumerate((5, 7, 12, 20, 33, 64, 90, 150))]
    texts = []
    for i in range(64):
        item = edited(items[i % 8], i, i // 16) if i % 8 > 3 else items[i % 8]
        texts.append(prose(i, 40 * i) + "\n" + item.upper() + " " + prose(500 + i, 300))
    texts += [items[6][: len(items[6]) // 2], prose(7777, 900), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "too short"), (7, items[7])], "item_id long, text string")
    expected = set()
    for item_id, item in enumerate(items):
        own = shingle_set(item)
        expected |= {(d, item_id) for d, text in enumerate(texts) if len(own & shingle_set(text)) >= 0.8 * len(own)}
    assert len(expected) > 50
    found = decontamination.find_leaks(docs_of(texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected and found.count() == len(expected)
    monkeypatch.setattr(decontamination.item_blocks, "__defaults__", (500,))
    clean = decontamination.drop_leaks(docs_of(texts), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}


def test_short_items_and_other_scripts(spark, docs_of):
    poem = "床前明月光疑是地上霜举头望明月低头思故乡白日依山尽黄河入海流欲穷千里目更上一层楼"
    items = [(1, "Why three words"), (2, poem), (3, "It’s the “last” one — or so they said"), (4, "?!"), (5, "明月")]
    texts = [
        f"{prose(1)} why three, words {prose(2)}", "why three other words", f"前言{poem}。后记", "It's the \"last\" one\u00a0- or so they said",
        "the last one", "明 日 月",
    ]
    found = decontamination.find_leaks(docs_of(texts), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(0, 1), (2, 2), (2, 5), (3, 3)]


def test_leaks_of_odd_documents(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, prose(3, 20))], "item_id long, text string")
    assert decontamination.drop_leaks(odd_docs, benchmark).count() == odd_docs.count() - 1
    assert decontamination.drop_leaks(odd_docs, benchmark.limit(0)).exceptAll(odd_docs).count() == 0
    assert decontamination.find_leaks(odd_docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(odd_docs.limit(0), benchmark).count() == 0
