"""Similarity measures against brute-force definitions on small made-up product names."""

from __future__ import annotations

import random
from difflib import SequenceMatcher

import pytest

from tillroll.functions import similarity


def _lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, other in enumerate(b):
            cur.append(prev[j] + 1 if ch == other else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def _ratio(a: str, b: str) -> float:
    return 0.0 if not a and not b else 200.0 * _lcs_dp(a, b) / (len(a) + len(b))


def _token_set_ratio(x: str, y: str) -> float:
    """Token-set ratio from its definition: best ratio among the shared/left/right strings."""
    xs, ys = set(x.split()), set(y.split())
    if not xs or not ys:
        return 0.0
    shared = " ".join(sorted(xs & ys))
    left = " ".join(sorted(xs - ys))
    right = " ".join(sorted(ys - xs))
    if not left or not right:
        return 100.0
    a = (shared + " " + left).strip()
    b = (shared + " " + right).strip()
    cands = [_ratio(a, b)]
    if shared:
        cands += [_ratio(shared, a), _ratio(shared, b)]
    return max(cands)


def test_lcs_matches_dynamic_programming():
    rng = random.Random(7)
    for _ in range(300):
        a = "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 12)))
        b = "".join(rng.choice("abcd ") for _ in range(rng.randint(0, 70)))
        assert similarity.lcs_length(a, b) == _lcs_dp(a, b)


PAIRS = [("hot dog classic", "hot dog"), ("kawa latte duza", "latte"), ("zapiekanka", "zapiekanka z serem"),
         ("burger wolowy", "cheeseburger"), ("frytki", "kawa"), ("a b c", "c b a"), ("", "kawa"),
         ("hot dog xxl", "hot dog z cebula"), ("pizza pepperoni", "pizza margherita"),
         ("kanapka kurczak", "kurczak kanapka premium"), ("nachos", "nachosy")]


def test_token_set_score_matches_definition():
    for x, y in PAIRS:
        place, score, _ = similarity.Shelf([sorted(set(y.split()))]).best_token_set(sorted(set(x.split())))
        assert place == 0 and score == pytest.approx(_token_set_ratio(x, y)), (x, y)


def _names(rng: random.Random, n: int) -> list[str]:
    word = lambda: "".join(rng.choice("abcdeo") for _ in range(rng.randint(1, 7)))
    common = [word() for _ in range(25)]
    return [" ".join(rng.choice(common) if rng.random() < 0.5 else word() for _ in range(rng.randint(0, 5))) for _ in range(n)]


def test_pruned_searches_equal_comparing_all():
    rng = random.Random(11)
    menu, products = _names(rng, 150) + ["x" * 250 + " a", "a b", "b a"], _names(rng, 300) + ["x" * 249, ""]
    words = [list(dict.fromkeys(m.split())) for m in menu]
    shelf, compared = similarity.Shelf(words, menu), 0
    for p in products:
        own = list(dict.fromkeys(p.split()))
        scores = [_token_set_ratio(p, m) for m in menu]
        place, score, n = shelf.best_token_set(own)
        assert place == scores.index(max(scores)) and score == pytest.approx(max(scores))
        compared += n
        among = [i for i, w in enumerate(words) if set(w) & set(own)] or range(len(menu))
        hybrid = [(0.6 * (len(set(words[i]) & set(own)) / len(set(words[i]) | set(own)) if own and words[i] else 0.0)
                   + 0.4 * SequenceMatcher(None, p, menu[i], False).ratio(), -i) for i in among]
        place, score, _, _ = shelf.best_hybrid(own, p)
        assert (score, -place) == (pytest.approx(max(hybrid)[0]), max(hybrid)[1])
    assert compared < 0.3 * len(menu) * len(products)
