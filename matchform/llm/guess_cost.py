"""How many guesses an attacker needs for a password, as a power of ten.

The password is cut into words, dates, repeats, keyboard walks and single
letters tried by brute force. Dynamic programming finds the cheapest cut: the
guesses of the parts multiply, so their logarithms add up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

# Words common in passwords, most common first; their position is the number of guesses.
COMMON_WORDS = """password admin love welcome dragon monkey letmein master sunshine princess football shadow
baseball michael jordan superman iloveyou trustno ashley bailey hello charlie donald secret freedom whatever
summer winter spring autumn flower login test guest root user changeme default example sample access service
system server database network company office account private public key token value your here none null
true false string placeholder demo temp home house family happy star angel lucky blue green black white red
money coffee cheese cookie pepper ginger tiger lion eagle hunter killer soccer hockey tennis golf music guitar
january february march april may june july august september october november december monday tuesday
wednesday thursday friday saturday sunday one two three four five six seven eight nine ten the and for you
""".split()
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
LOOKALIKES = str.maketrans("01345789@$", "oieasbtgas")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


RANKS = {w: i + 1 for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}
SHORTEST, LONGEST = 3, 24      # letters of a word
STEPS = {(a, b) for row in KEYBOARD_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
LETTER = 1.0                   # a letter by brute force: ten guesses
DATES = math.log10(365 * 120)


def _run(text: str, i: int, follows) -> int:
    end = i + 1
    while end < len(text) and follows(text[end - 1], text[end]):
        end += 1
    return end


class AnyWord(dict):
    """Ranks under which every run of letters is a word, tried right after the common ones."""

    def __contains__(self, word: str) -> bool:
        return word.isalpha()

    def get(self, word: str, default: int | None = None) -> int | None:
        return RANKS.get(word) or (len(RANKS) + 1 if word.isalpha() else default)


def _spellings(value: str) -> tuple[str, str]:
    """``value`` in lower case, and with lookalikes such as 0 and $ read as letters as well."""
    lower = value.lower()
    if len(lower) != len(value):               # letters that grow in lower case
        lower = value
    return lower, lower.translate(LOOKALIKES)


def possible_words(value: str) -> set[str]:
    """Every run of letters inside ``value`` that ``guess_cost`` looks up."""
    return {run for text in _spellings(value) for i in range(len(text))
            for end in range(i + SHORTEST, min(len(text), i + LONGEST) + 1) if (run := text[i:end]).isalpha()}


def guess_cost(value: str, ranks: Mapping[str, int] = RANKS) -> float:
    """Base-10 logarithm of the guesses for ``value``, trying the words of ``ranks``; 0 for an empty one."""
    lower, plain = _spellings(value)
    cost = [0.0] + [math.inf] * len(value)
    for i in range(len(value)):
        parts = [(i + 1, LETTER)]
        for end in range(i + SHORTEST, min(len(value), i + LONGEST) + 1):
            rank = ranks.get(lower[i:end]) or ranks.get(plain[i:end])
            if rank:
                variants = (lower[i:end] not in ranks) + (value[i:end] != lower[i:end])
                parts.append((end, math.log10(rank + 1) + variants * math.log10(2)))
        if i == 0 or lower[i] != lower[i - 1]:
            end = _run(lower, i, str.__eq__)
            if end - i > 2:
                parts.append((end, LETTER + math.log10(end - i)))
        if i == 0 or (lower[i - 1], lower[i]) not in STEPS:
            end = _run(lower, i, lambda a, b: (a, b) in STEPS)
            if end - i > 2:
                parts.append((end, math.log10(50) + math.log10(end - i)))
        date = DATE.match(value, i)
        if date:
            parts.append((date.end(), DATES))
        for end, more in parts:
            cost[end] = min(cost[end], cost[i] + more)
    return cost[-1]
