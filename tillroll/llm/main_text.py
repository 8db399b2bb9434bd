"""Main text of web pages: a recurrent network reads all blocks of a page in both directions and labels each."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import Block, page_blocks
from tillroll.llm.layouts import example_pages
from tillroll.llm.text import keep_batches_short

PATH, WORDS, SHAPE = 512, 128, 8     #: numbers that describe the tags, the words and the shape of a block
STATE = 24                           #: numbers that the network remembers in each direction
EXAMPLES, PASSES, PAGES = 2000, 12, 16   #: pages to learn from, how often each is read, and how many at once
STEPS = 2048                         #: blocks that are described at once


def describe(blocks: list[Block]) -> np.ndarray:
    """One row for each block: hashed tags and names of its path, hashed words, then links, length, signs and place."""
    rows = np.zeros((len(blocks), PATH + WORDS + SHAPE), np.float32)
    for row, block in zip(rows, blocks):
        for at, word in enumerate(reversed(block.path)):
            row[crc32(word.encode()) % PATH] = 1
            if at < 2:
                row[crc32(f"{at} {word}".encode()) % PATH] = 1
        words = block.text.lower().split()
        row[PATH:PATH + WORDS] = np.sqrt(np.bincount([crc32(w.encode()) % WORDS for w in words], minlength=WORDS) / len(words))
        n = len(block.text)
        row[PATH + WORDS:] = (block.links, np.log1p(n) / 6, np.log1p(len(words)) / 4, block.text[-1] in ".!?:\"”", n < 30,
                              block.place, 1 - block.place, 1)
    return rows


@dataclass
class Direction:
    """Weights of one direction: input, state and output."""
    inputs: np.ndarray
    states: np.ndarray
    output: np.ndarray

    def read(self, x: np.ndarray, h: np.ndarray, c: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All states (step, page, number) and the last ones, for descriptions ``x`` (step, page, number)."""
        z, states = x @ self.inputs, np.empty((*x.shape[:2], h.shape[1]), np.float32)
        k = h.shape[1]
        for t in range(len(x)):
            a = z[t] + h @ self.states
            gates, fresh = 1 / (1 + np.exp(-a[:, :3 * k])), np.tanh(a[:, 3 * k:])
            keep, add, show = gates[:, :k], gates[:, k:2 * k], gates[:, 2 * k:]
            before, c = (h, c), keep * c + add * fresh
            h = show * np.tanh(c)
            states[t] = h
            if trace is not None:
                trace.append((*before, c, keep, add, show, fresh))
        return states, h, c

    def gradients(self, x: np.ndarray, errors: np.ndarray, trace: list) -> list[np.ndarray]:
        """Gradients of the input and state weights, for the errors (step, page) of the summed output."""
        dz, d_states = np.empty((*x.shape[:2], self.inputs.shape[1]), np.float32), np.zeros_like(self.states)
        dh = dc = np.zeros((x.shape[1], len(self.states)), np.float32)
        for t in range(len(x) - 1, -1, -1):
            h0, c0, c, keep, add, show, fresh = trace[t]
            dh = dh + errors[t][:, None] * self.output
            seen = np.tanh(c)
            dc = dc + dh * show * (1 - seen ** 2)
            dz[t] = np.hstack([dc * c0 * keep * (1 - keep), dc * fresh * add * (1 - add), dh * seen * show * (1 - show),
                               dc * add * (1 - fresh ** 2)])
            d_states += h0.T @ dz[t]
            dh, dc = dz[t] @ self.states.T, dc * keep
        return [np.tensordot(x, dz, ([0, 1], [0, 1])), d_states]


def turned(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each page's steps from last to first; what fills short pages up stays behind them."""
    steps = np.arange(len(x))[:, None]
    return np.take_along_axis(x, np.where(steps < lengths, lengths - 1 - steps, steps).reshape(*x.shape[:2], *[1] * (x.ndim - 2)), 0)


def learn_main_text(examples: Iterable[tuple[str, str]] | None = None, seed: int = 0) -> list[Direction]:
    """Train on pages as (html, main text), whose lines are the blocks to keep. Without any, example layouts are made."""
    pages = []
    for html, text in example_pages(EXAMPLES) if examples is None else examples:
        blocks, kept = page_blocks(html), set(text.split("\n"))
        if blocks:
            pages.append((describe(blocks).astype(np.float16), np.array([b.text in kept for b in blocks], np.float32)))
    draw = np.random.default_rng(seed)
    size = PATH + WORDS + SHAPE
    weights = [draw.normal(0, s, shape).astype(np.float32) for _ in range(2) for s, shape in (
        (0.05, (size, 4 * STATE)), (0.1, (STATE, 4 * STATE)), (0.1, STATE))]
    moves, spreads, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    pages.sort(key=lambda page: len(page[1]))        # pages of like length are read together
    groups = [pages[at:at + PAGES] for at in range(0, len(pages), PAGES)]
    for i in range(PASSES):
        for g in draw.permutation(len(groups)):
            lengths = np.array([len(y) for _, y in groups[g]])
            x, y = np.zeros((lengths.max(), len(lengths), size), np.float32), np.zeros((lengths.max(), len(lengths)), np.float32)
            for b, (rows, labels) in enumerate(groups[g]):
                x[:len(labels), b], y[:len(labels), b] = rows, labels
            there = np.arange(len(x))[:, None] < lengths
            model = [Direction(*weights[:3]), Direction(*weights[3:])]
            none, traces, inputs = np.zeros((len(lengths), STATE), np.float32), ([], []), (x, turned(x, lengths))
            states = [d.read(i, none, none, t)[0] for d, i, t in zip(model, inputs, traces)]
            total = states[0] @ model[0].output + turned(states[1] @ model[1].output, lengths)
            errors = (1 / (1 + np.exp(-total)) - y) * there / there.sum()
            slopes = []
            for d, i_, e, t, s in zip(model, inputs, (errors, turned(errors, lengths)), traces, states):
                slopes += [*d.gradients(i_, e, t), np.tensordot(e, s, ([0, 1], [0, 1]))]
            step += 1
            for w, slope, move, spread in zip(weights, slopes, moves, spreads):
                move += 0.1 * (slope - move)
                spread += 0.01 * (slope ** 2 - spread)
                w -= 0.01 * (1 - i / PASSES) * (move / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return [Direction(*weights[:3]), Direction(*weights[3:])]


def label_pages(pages: list[list[Block]], model: list[Direction]) -> list[np.ndarray]:
    """Whether each block of each page is main text. Long pages are described piece by piece, so memory stays bounded."""
    labels: list[np.ndarray] = [np.empty(0, bool)] * len(pages)
    by_length, at = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i])), 0
    while at < len(by_length):
        together = by_length[at:at + 64]
        together = together[:max(1, STEPS // len(pages[together[-1]]))]
        at += len(together)
        longest = len(pages[together[-1]])
        scores = np.zeros((longest, len(together)), np.float32)
        for direction, order in zip(model, (1, -1)):
            h = c = np.zeros((len(together), STATE), np.float32)
            for start in range(0, longest, STEPS):
                x = np.zeros((min(STEPS, longest - start), len(together), PATH + WORDS + SHAPE), np.float32)
                for b, i in enumerate(together):
                    rows = describe(pages[i][::order][start:start + STEPS])
                    x[:len(rows), b] = rows
                states, h, c = direction.read(x, h, c)
                part = states @ direction.output
                for b, i in enumerate(together):
                    n = min(len(pages[i]) - start, len(part))
                    if n > 0:
                        where = slice(start, start + n) if order == 1 else slice(len(pages[i]) - start - n, len(pages[i]) - start)
                        scores[where, b] += part[:n, b][::order]
        for b, i in enumerate(together):
            labels[i] = scores[:len(pages[i]), b] > 0
    return labels


def main_text(pages: DataFrame, model: list[Direction], html: str = "html") -> Column:
    """The article of every page, one line for each block; empty for null and empty pages and those without an article."""
    keep_batches_short(pages.sparkSession)
    weights = pages.sparkSession.sparkContext.broadcast([(d.inputs, d.states, d.output) for d in model])

    @F.pandas_udf("string")
    def extracted(texts: pd.Series) -> pd.Series:
        blocks = [page_blocks(t) for t in texts]
        labels = label_pages(blocks, [Direction(*w) for w in weights.value])
        return pd.Series(["\n".join(b.text for b, keep in zip(page, kept) if keep) for page, kept in zip(blocks, labels)], dtype=object)
    return extracted(F.col(html))
