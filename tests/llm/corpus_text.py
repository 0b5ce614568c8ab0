"""Made-up prose for corpus tests."""

from __future__ import annotations

import random

WORDS = [a + b for a in "ba ce di fo gu ly mar nep".split() for b in "ton rak sil vem dor pix wen".split()]


def prose(seed: int, n_words: int = 80) -> str:
    words = random.Random(seed).choices(WORDS, k=n_words)
    return " ".join(w if i % 9 else f"{w}.\n" for i, w in enumerate(words, 1))
