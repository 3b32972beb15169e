"""Class-conditional Kneser-Ney models over the letters of words, for two classes.

A word is read as its letters between two boundary marks, and each letter is
predicted from the letters before it. Every class keeps its own counts for the
longest contexts; all shorter contexts use one continuation model built from
the pooled counts of all classes, so an expression that a class has hardly
seen is smoothed by what the whole training text says about it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

START, END = "\x02", "\x03"
MEMO_GRAMS = 400_000


def letter_grams(word: str, order: int) -> list[str]:
    """The ``order``-letter windows that predict each letter of ``word`` and its end."""
    padded = START * (order - 1) + word + END
    return [padded[i:i + order] for i in range(len(padded) - order + 1)]


class ClassModels:
    """Interpolated Kneser-Ney letter models, one per class, over a shared backoff."""

    def __init__(self, counts: Mapping[int, Mapping[str, int]], order: int, discount: float = 0.75):
        """``counts`` has the letter windows of class 0 and of class 1."""
        self.order, self.discount = order, discount
        self.own = {c: self._by_context(counts.get(c, {})) for c in (0, 1)}
        pooled = {g for grams in counts.values() for g in grams}
        self.shared = []
        while order > 1:                       # continuation counts: distinct letters to the left
            shorter = Counter(g[1:] for g in pooled)
            self.shared.append(self._by_context(shorter))
            pooled = set(shorter)
            order -= 1
        self.letters = max(1, len(pooled)) + 1     # one more for letters never seen
        self._memo: dict[str, float] = {}

    @staticmethod
    def _by_context(grams: Mapping[str, int]) -> dict[str, tuple[dict[str, int], int]]:
        table: dict[str, dict[str, int]] = defaultdict(dict)
        for g, n in grams.items():
            table[g[:-1]][g[-1]] = n
        return {h: (letters, sum(letters.values())) for h, letters in table.items()}

    def _smoothed(self, entry, letter: str, lower: float) -> float:
        if not entry:
            return lower
        letters, total = entry
        return (max(letters.get(letter, 0) - self.discount, 0.0)
                + self.discount * len(letters) * lower) / total

    def _backoff(self, gram: str) -> float:
        """Shared probability of the last letter of ``gram``, from its shorter contexts."""
        p = 1.0 / self.letters
        for k in range(len(self.shared) - 1, -1, -1):
            p = self._smoothed(self.shared[k].get(gram[k + 1:-1]), gram[-1], p)
        return p

    def log_ratio(self, gram: str) -> float:
        """Log-probability of the last letter of ``gram`` in class 1, less that in class 0."""
        found = self._memo.get(gram)
        if found is None:
            lower = self._backoff(gram)
            one, zero = (self._smoothed(self.own[c].get(gram[:-1]), gram[-1], lower) for c in (1, 0))
            found = math.log(one) - math.log(zero)
            if len(self._memo) < MEMO_GRAMS:
                self._memo[gram] = found
        return found


class Ratios(dict):
    """For each word its letters and the sum of their log-ratios; the first words to come are remembered."""

    def __init__(self, models: ClassModels):
        super().__init__()
        self.models = models

    def __missing__(self, word: str) -> tuple[int, float]:
        grams = letter_grams(word, self.models.order)
        found = len(grams), sum(map(self.models.log_ratio, grams))
        if len(word) <= 40 and len(self) < MEMO_GRAMS:
            self[word] = found
        return found


def count_grams(words: Iterable[tuple[str, int]], order: int) -> Counter:
    """Counts of letter windows over ``(word, times)`` pairs."""
    out: Counter = Counter()
    for word, times in words:
        for g in letter_grams(word, order):
            out[g] += times
    return out
