"""Texts as NumPy arrays inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

# Characters or bytes worked on at once; a longer text makes a slice of its own.
SLICE_SIZE = 250_000


def slices(lengths: Sequence[int], limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Consecutive slices of rows whose lengths add up to at most ``limit``."""
    start = total = 0
    for i, length in enumerate(lengths):
        if i > start and total + length > limit:
            yield slice(start, i)
            start, total = i, 0
        total += length
    if start < len(lengths):
        yield slice(start, len(lengths))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


# Marks and spaces beyond ASCII, and letters of scripts that write no spaces between words.
_WIDE_MARKS = r"\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb\u00bf\u1680\u2000-\u206f\u3000-\u3004\u3008-\u3020\u30fb\ufe10-\ufe6f\uff01-\uff0f\uff1a-\uff20\ufeff"
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30fa\u30fc-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_APART = re.compile(f"[{_WIDE_MARKS}]|([{_UNSPACED}])")


def set_apart(text: str) -> str:
    """Put spaces in place of marks beyond ASCII, and around each letter of a script without spaces."""
    if text.isascii() or not _APART.search(text):
        return text
    return _APART.sub(lambda found: f" {found[1]} " if found[1] else " ", text)


# Letters and digits, and every byte of a character beyond ASCII.
_IN_WORD = np.array([chr(b).isalnum() if b < 0x80 else True for b in range(256)])
# Weights of the bytes of a word by their place; longer words use them again.
_PLACES = 1024
_WEIGHTS = np.random.default_rng(20_261).integers(1, 2**63, _PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly, so that any of their bits can decide an order."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, and where each text's words begin and end.

    Words are runs of letters and digits; what lies between them does not matter.
    Scripts without spaces have words of one letter.
    """
    own = [set_apart(text).lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" ".join([*own, b""]), np.uint8)
    bounds = np.cumsum([0, *(len(text) + 1 for text in own)])
    inside = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    lengths = ends - starts
    # Only bytes of words, each weighted by its place in the word.
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    weighted = (data[inside].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[place % _PLACES]
    return mixed(np.add.reduceat(weighted, first)), np.searchsorted(starts, bounds)


def shingles(texts: Sequence[str], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` neighbouring words of each text, and the texts' bounds among them."""
    return word_groups(*words(texts), size)


def word_groups(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of texts whose words are hashed already."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    if not counts.any():
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    joined = hashes[: len(hashes) - size + 1].copy()
    for i in range(1, size):
        joined = joined * _MIX + hashes[i : len(hashes) - size + 1 + i]
    starts = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], counts)
    return mixed(joined[at]), starts
