"""String similarity for product matching: the best of many texts, found without comparing them all.

A cheap upper bound of the score, from shared words, lengths and counts of characters, is known for all texts at once. They are
compared in the order of their bounds until none can beat the best score, so the costly measures run for few of them.
"""

from __future__ import annotations

from collections.abc import Callable
from difflib import SequenceMatcher
from functools import cached_property

import numpy as np

LETTERS = 64         #: counters of characters; characters that share one only loosen the bound
ROUNDING = 1e-9      #: a bound this far below a score can't be that score


def lcs_length(a: str, b: str) -> int:
    """Longest common subsequence length in characters (bit-parallel, one word per row of b)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(b):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(b)) - 1
    v = full
    for ch in a:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(b) - bin(v).count("1")


def sequence_ratio(a: str, b: str) -> float:
    """Ratio 2M/(len(a)+len(b)) of matching blocks, with ``a`` as the first text; frequent characters count in long texts too."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def letters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4") % LETTERS
    return np.bincount(codes, minlength=LETTERS)


class Shelf:
    """Texts to search, as word lists without repeats, and optionally a text of each that is compared as a sequence.

    A search gives (place, score, compared): the best text, the first of equally good ones, and how many texts were compared
    by characters. The place is -1 if there is none.
    """

    def __init__(self, words: list[list[str]], texts: list[str] | None = None) -> None:
        self.words, self.texts = [list(w) for w in words], texts
        self.n_words = np.array([len(w) for w in words], np.int64)
        self.chars = np.array([sum(map(len, w)) for w in words], np.int64)
        self.holders: dict[str, list[int]] = {}
        for place, own in enumerate(words):
            for word in own:
                self.holders.setdefault(word, []).append(place)

    @cached_property
    def word_letters(self) -> np.ndarray:
        return np.array([letters("".join(w)) for w in self.words]).reshape(-1, LETTERS)

    @cached_property
    def text_letters(self) -> np.ndarray:
        return np.array([letters(t) for t in self.texts]).reshape(-1, LETTERS)

    def _shared(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number and characters of the words that each text shares with ``words``."""
        shared, chars = np.zeros(len(self.words), np.int64), np.zeros(len(self.words), np.int64)
        for word in words:
            at = self.holders.get(word, [])
            shared[at] += 1
            chars[at] += len(word)
        return shared, chars

    @staticmethod
    def _search(bounds: np.ndarray, measure: Callable[[int], float], exact: np.ndarray) -> tuple[int, float, int]:
        """The first text of the highest score; where ``exact``, the bound is the score."""
        best, score, compared = -1, -1.0, 0
        for place in np.argsort(-bounds, kind="stable").tolist():
            if bounds[place] < score - ROUNDING:
                break
            compared += not exact[place]
            found = float(bounds[place]) if exact[place] else measure(place)
            if found > score or (found == score and place < best):
                best, score = place, found
        return best, score, compared

    def best_token_set(self, words: list[str]) -> tuple[int, float, int]:
        """Best text by token-set ratio, on a scale from 0 to 100.

        0 if either set is empty; 100 if one contains the other; otherwise the largest of
        200(p+LCS(x,y))/(Lx+Ly), 200|s|/(|s|+Lx) and 200|s|/(|s|+Ly), where s, x, y are the sorted
        shared, left-only and right-only words joined by spaces, p = |s|+1 if s is non-empty else 0,
        Lx = p+|x| and Ly = p+|y|.
        """
        n, chars = len(words), sum(map(len, words))
        shared, shared_chars = self._shared(words)
        s = shared_chars + np.maximum(shared - 1, 0)
        p = np.where(shared > 0, s + 1, 0)
        left = chars - shared_chars + np.maximum(n - shared - 1, 0)
        right = self.chars - shared_chars + np.maximum(self.n_words - shared - 1, 0)
        empty = (self.n_words == 0) | (n == 0)
        contained = (shared == n) | (shared == self.n_words)
        length = np.maximum(2 * p + left + right, 1)
        by_shared = 200.0 * s / np.maximum(s + p + np.minimum(left, right), 1)
        common = (np.minimum(self.word_letters, letters("".join(words))).sum(1) - shared_chars
                  + np.maximum(np.minimum(n, self.n_words) - shared - 1, 0))
        bounds = np.maximum(200.0 * (p + np.minimum(common, np.minimum(left, right))) / length, by_shared)
        bounds = np.where(empty, 0.0, np.where(contained, 100.0, bounds))

        def measure(place: int) -> float:
            own, other = set(words), set(self.words[place])
            lcs = lcs_length(" ".join(sorted(own - other)), " ".join(sorted(other - own)))
            return float(max(200.0 * (int(p[place]) + lcs) / int(length[place]), by_shared[place]))
        return self._search(bounds, measure, empty | contained)

    def best_hybrid(self, words: list[str], text: str) -> tuple[int, float, int, bool]:
        """Best text by 0.6 Jaccard of the words plus 0.4 sequence ratio, among those that share a word, or all if none does.

        Also tells whether any shares a word.
        """
        shared, _ = self._shared(words)
        among = np.flatnonzero(shared) if shared.any() else np.arange(len(self.words))
        union = len(words) + self.n_words[among] - shared[among]
        jaccard = np.where(shared[among] > 0, shared[among] / np.maximum(union, 1), 0.0)
        common = np.minimum(self.text_letters[among], letters(text)).sum(1)
        lengths = np.array([len(self.texts[i]) for i in among], np.int64) + len(text)
        ratio = np.where(lengths > 0, 2.0 * common / np.maximum(lengths, 1), 1.0)

        def measure(at: int) -> float:
            return 0.6 * float(jaccard[at]) + 0.4 * sequence_ratio(text, self.texts[among[at]])
        best, score, compared = self._search(0.6 * jaccard + 0.4 * ratio, measure, np.zeros(len(among), bool))
        return (int(among[best]) if best >= 0 else -1), score, compared, bool(shared.any())
