"""Group spelling variants of words by a dictionary of trie-node pairs.

Each word is a path through a trie of the words and one through a trie of the
reversed words. Every place in a word splits it into a node of the first trie
(what lies before) and one of the second (what lies behind). A dictionary holds
these pairs of integers: for every place between two letters, and for every
letter that is skipped. Two words meet under a pair exactly if one inserted,
deleted or replaced letter turns one into the other, so no two words are ever
compared letter by letter.

A node's number is mixed from its parent's number and the letter that leads to
it. All tasks thus give a node the same number without sharing a trie, and a
pair identifies its two parts by 128 bits. At most one word is stored whole
under a pair, and as many with a skipped letter as there are letters, so groups
stay small however large the vocabulary is.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listpulse.llm.tables import stored, whole_text
from listpulse.llm.text_arrays import code_points, mixed, slices

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
# How many times as frequent a word must be to count as the right form of another.
FORM_RATIO = 10

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ROOTS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344], np.uint64)


def letter_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(doc_id, run)``: every run of at least ``min_length`` letters of every whole text, A-Z in lower case."""
    found = F.regexp_extract_all(whole_text(), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("run")).select(
        "doc_id", F.translate("run", _CAPITALS, _CAPITALS.lower()).alias("run")
    )


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``(id, word, n)`` of the frequent words of ``(word)``; ids rise with falling ``n``, then with the word."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where(F.col("n") >= min_count), "word-counts")
    return stored(
        counts.orderBy(F.desc("n"), "word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary"
    )


def trie_nodes(letters: np.ndarray, lengths: np.ndarray, root: np.uint64) -> np.ndarray:
    """Numbers of the nodes on each word's path, root included, one word after the other."""
    nodes = np.empty(len(letters) + len(lengths), np.uint64)
    order = np.argsort(-lengths, kind="stable")
    first_node = (np.cumsum(lengths + 1) - lengths - 1)[order]
    first_letter = (np.cumsum(lengths) - lengths)[order]
    longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    at = np.full(len(lengths), root)
    nodes[first_node] = at
    for depth, n in enumerate(longer.tolist()):
        at = mixed(at[:n] * _STEP + letters[first_letter[:n] + depth])
        nodes[first_node[:n] + depth + 1] = at
    return nodes


def _pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, words = batch.column("id").to_numpy(), batch.column("word").to_pylist()
        for part in slices([len(w) for w in words]):
            lengths = np.array([len(w) for w in words[part]], np.int64)
            letters = code_points("".join(words[part])).astype(np.uint64)
            before = trie_nodes(letters, lengths, _ROOTS[0])
            # The reversed words in reversed order give the nodes behind each place, last place first.
            behind = trie_nodes(letters[::-1], lengths[::-1], _ROOTS[1])[::-1]
            word_of = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(letters)) + word_of
            starts_word = np.diff(word_of, prepend=-1) > 0
            # Leaving out any letter of a run of equal ones gives the same word; its first letter stands for all.
            first_of_run = starts_word | (np.diff(letters.astype(np.int64), prepend=-1) != 0)
            columns = {
                "before": np.concatenate((before, before[place])).view(np.int64),
                "behind": np.concatenate((behind, behind[place + 1])).view(np.int64),
                "id": np.concatenate((np.repeat(ids[part], lengths + 1), ids[part][word_of])),
                "skips": np.repeat([False, True], [len(before), len(place)]),
                "shortens": np.concatenate((np.zeros(len(before), bool), first_of_run)),
            }
            yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})


def near_words(words: DataFrame) -> DataFrame:
    """``(id, n_near, nearest)`` of every word of ``(id, word)`` with near words: their number and the least id."""
    pairs = words.select("id", "word").mapInArrow(
        _pair_batches, "before long, behind long, id long, skips boolean, shortens boolean"
    )
    same = Window.partitionBy("before", "behind").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    skipping, shortening = F.when(F.col("skips"), F.col("id")), F.when(F.col("shortens"), F.col("id"))
    groups = pairs.select(
        "*",
        F.min(F.when(~F.col("skips"), F.col("id"))).over(same).alias("whole"),
        F.count(skipping).over(same).alias("n_skipping"),
        F.min(skipping).over(same).alias("first"),
        F.nth_value(skipping, 2, ignoreNulls=True).over(same).alias("second"),
        F.count(shortening).over(same).alias("n_shortening"),
        F.min(shortening).over(same).alias("first_shortening"),
    )
    # A word with a skipped letter is near the others with one (replaced) and the word stored whole (deleted).
    shorter = F.when(F.col("shortens"), F.col("whole"))
    replaced = F.when(F.col("first") == F.col("id"), F.col("second")).otherwise(F.col("first"))
    found = groups.select(
        "id",
        F.when(F.col("skips"), F.col("n_skipping") - 1 + shorter.isNotNull().cast("int")).otherwise(F.col("n_shortening")).alias("n"),
        F.when(F.col("skips"), F.least(replaced, shorter)).otherwise(F.col("first_shortening")).alias("nearest"),
    )
    return found.where("n > 0").groupBy("id").agg(F.sum("n").alias("n_near"), F.min("nearest").alias("nearest"))


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """``(id, root)``: where following ``(id, form)`` ends, for chains of at most ``longest`` steps."""
    roots = stored(forms.select("id", F.col("form").alias("root")), "spelling-roots")
    for _ in range(ceil(log2(longest)) if longest > 1 else 0):
        onward = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def spelling_forms(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word among the occurrences ``(word)``.

    Words are near if they differ by one inserted, deleted or replaced letter.
    ``form`` is the most frequent near word (of equals the least), if it is at
    least ten times as frequent as the word itself; ``root`` is where the forms
    lead, the word itself if it has none. Null and short words are left out.
    """
    known = vocabulary(words)
    near = stored(near_words(known), "near-words")
    candidates = known.join(near, "id", "left")
    form = known.select(F.col("id").alias("nearest"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    judged = candidates.join(form.hint("merge"), "nearest", "left").withColumn(
        "has_form", F.coalesce(F.col("form_n") >= FORM_RATIO * F.col("n"), F.lit(False))
    )
    judged = stored(judged, "spelling-forms")
    most = known.agg(F.max("n")).first()[0] or MIN_COUNT
    # Every step leads to a word ten times as frequent, so chains are short.
    roots = last_forms(judged.where("has_form").select("id", F.col("nearest").alias("form")), int(log(most / MIN_COUNT, FORM_RATIO)) + 1)
    root = roots.join(known.select(F.col("id").alias("root"), F.col("word").alias("root_word")), "root").select("id", "root_word")
    return judged.join(root, "id", "left").select(
        "word",
        F.when(F.col("has_form"), F.col("form")).alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("has_form"), F.col("form_n")).alias("form_n"),
    )
