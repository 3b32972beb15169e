"""A log-bilinear neural language model over many words, trained by noise-contrastive estimation.

The vectors of the two words before a position, weighted component by component,
add up to a prediction; its product with a word's own vector, plus that word's
bias, is the word's score. Noise-contrastive estimation learns to tell real words
from drawn ones, so no step of the training sums over the vocabulary.

Words of similar frequency form groups, which have vectors of their own. The
probability of a word is that of its group times that of the word within the
group, so its normalising sums grow with the square root of the vocabulary.
"""

from __future__ import annotations

import numpy as np

WIDTH = 16
NOISE = 48             # words, and groups, drawn for each batch
BATCH = 4096
RATE = 0.1
FIRST_SLOPE = 1.0      # squared slope that every parameter starts with; keeps first steps small


def _log_sums(scores: np.ndarray) -> np.ndarray:
    """The logarithm of the sum of exponentials of each row; overwrites ``scores``."""
    top = scores.max(axis=1, keepdims=True)
    scores -= top
    return np.log(np.exp(scores, out=scores).sum(axis=1)) + top[:, 0]


def _parts(shares: np.ndarray) -> np.ndarray:
    """The group of each word: about as many groups as the root of the words, the last word alone in its group."""
    weight = np.cumsum(np.sqrt(shares[:-1]))
    parts = np.ceil(weight / weight[-1:] * np.sqrt(len(weight))).astype(np.int64)
    return np.unique([*parts, len(shares) + 1], return_inverse=True)[1]


class LogBilinear:
    """A row of ``values`` for each word, one for the start of a text, one for each group and one for the weights.

    A row holds the vector of a word before a position, its vector at the position, and its bias.
    """

    def __init__(self, shares: np.ndarray, values: np.ndarray | None = None):
        """A model that predicts ``shares``, the words' shares of all tokens, everywhere, unless ``values`` are given."""
        self.shares, self.words = shares, len(shares)
        parts = _parts(shares)
        self.first = np.flatnonzero(np.diff(parts, prepend=-1))              # the first word of each group
        self.group_shares = np.add.reduceat(shares, self.first)
        self.group = parts + self.words + 1                                  # the row of each word's group
        if values is None:
            rows = self.words + 1 + len(self.first)
            values = np.zeros((rows + 1, 2 * WIDTH + 1), dtype=np.float32)
            values[:self.words + 1, :WIDTH] = np.random.default_rng(0).normal(0, 0.1, (self.words + 1, WIDTH))
            values[:self.words, -1] = np.log(shares)
            values[self.words + 1:rows, -1] = np.log(self.group_shares)
            values[-1] = [1.0] * WIDTH + [0.5] * WIDTH + [0]
        self.values = values
        self.before, self.after = values[:, :WIDTH], values[:, WIDTH:]
        self.near, self.far = values[-1, :WIDTH], values[-1, WIDTH:-1]

    def _predicted(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Predictions from the nearer and the farther word, with a one for the bias."""
        out = np.ones((len(one), WIDTH + 1), dtype=np.float32)
        out[:, :-1] = self.before[one] * self.near + self.before[two] * self.far
        return out

    def train(self, one: np.ndarray, two: np.ndarray, word: np.ndarray, memory: np.ndarray, seed: int) -> None:
        """One pass over positions with ``one`` and ``two`` before ``word``; ``memory``, like ``values``, keeps step sizes."""
        rng = np.random.default_rng(seed)
        levels = [(word, 0, self.shares), (self.group[word], self.words + 1, self.group_shares)]
        levels = [(target, at, np.cumsum(s), np.log(NOISE * s).astype(np.float32)) for target, at, s in levels]

        def step(columns: slice, index: np.ndarray, slopes: np.ndarray) -> None:
            order = np.argsort(index)
            rows = index[order]
            starts = np.flatnonzero(np.diff(rows, prepend=-1))
            rows, total = rows[starts], np.add.reduceat(slopes[order], starts)
            squares = memory[rows, columns] + total ** 2
            memory[rows, columns] = squares
            self.values[rows, columns] += RATE * total / np.sqrt(squares)

        for i in range(0, len(word), BATCH):
            a, b = one[i:i + BATCH], two[i:i + BATCH]
            predicted, back = self._predicted(a, b), 0
            for targets, at, draws, noise_log in levels:
                target = targets[i:i + BATCH]
                drawn = np.minimum(np.searchsorted(draws, rng.random(NOISE)), len(draws) - 1)
                own, other = self.after[target], self.after[drawn + at]
                # Probability of the wrong answer: noise for the real word, real for a drawn one.
                real = 1 / (1 + np.exp(np.clip((predicted * own).sum(1) - noise_log[target - at], -30, 30)))[:, None]
                fake = -1 / (1 + np.exp(np.clip(noise_log[drawn] - predicted @ other.T, -30, 30)))
                back = back + (real * own + fake @ other)[:, :-1]
                step(slice(WIDTH, None), np.concatenate([target, drawn + at]), np.concatenate([real * predicted, fake.T @ predicted]))
            weights = np.concatenate([(back * self.before[a]).sum(0), (back * self.before[b]).sum(0)])[None]
            step(slice(0, WIDTH), np.concatenate([a, b]), np.concatenate([back * self.near, back * self.far]))
            step(slice(0, 2 * WIDTH), np.array([len(self.values) - 1]), weights)

    def log_probabilities(self, one: np.ndarray, two: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probabilities of ``word`` after ``two`` and ``one``."""
        out = np.empty(len(word))
        order = np.argsort(self.group[word], kind="stable")
        groups = self.after[self.words + 1:-1].T
        ends = np.append(self.first[1:], self.words)
        for i in range(0, len(word), BATCH):
            at = order[i:i + BATCH]
            predicted, own = self._predicted(one[at], two[at]), word[at]
            group = self.group[own]
            logs = (predicted * self.after[group]).sum(1)
            for k in range(0, len(at), 512):
                logs[k:k + 512] -= _log_sums(predicted[k:k + 512] @ groups)
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            for start, end in zip(cuts, cuts[1:]):
                k = group[start] - self.words - 1
                if ends[k] - self.first[k] > 1:
                    here = predicted[start:end]
                    logs[start:end] += (here * self.after[own[start:end]]).sum(1) - _log_sums(here @ self.after[self.first[k]:ends[k]].T)
            out[at] = logs
        return out
