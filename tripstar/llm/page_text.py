"""The main text of web pages, by a recurrent network that labels their blocks.

A page is read as a sequence of blocks: stretches of text between block-level tags. A
block is described by hashed vectors of its tag path, with class names and ids, and of
its words. A bidirectional LSTM reads the whole sequence from both ends, so a block is
judged by everything around it, and tells main text from menus, notices and the rest.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.common import small_python_batches

# Buckets for names on the tag path, for words, and for the size of a block.
PATH_BUCKETS, WORD_BUCKETS, SIZE_BUCKETS = 4_096, 1_024, 12
INPUTS = PATH_BUCKETS + WORD_BUCKETS + SIZE_BUCKETS
# Cells of the network in either direction.
CELLS = 16
# Pull of the weights towards zero while learning.
DECAY = 0.01
# Pages whose errors are added up before the weights change.
LEARNED_AT_ONCE = 32
# Pages read side by side, and blocks of each read at a time.
PAGES, STEPS = 64, 256

# Stands in the main text of pages to learn from.
MARK = "\ue000"

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = ("title", "template")
# Start tags that end an open element of the same group.
_ENDS = {
    "p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",),
}


# Comments and scripts, also unclosed ones, which then reach to the end.
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)", re.IGNORECASE | re.DOTALL)


@lru_cache(maxsize=100_000)
def _path_buckets(tag: str, names: str) -> frozenset[int]:
    words = {tag, *re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())}
    return frozenset(zlib.crc32(w.encode()) % PATH_BUCKETS for w in words)


@lru_cache(maxsize=100_000)
def _word_bucket(word: str) -> int:
    return PATH_BUCKETS + zlib.crc32(word.strip(".,:;!?").encode("utf-8", "replace")) % WORD_BUCKETS


class Page(HTMLParser):
    """A page's blocks in order: ``texts``, and the inputs and their values for each of them."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.inputs: list[int] = []  # those of all blocks in a row
        self.values: list[float] = []
        self.ends: list[int] = []
        self._open: list[tuple[str, frozenset[int]]] = [("", frozenset())]
        self._times_open: Counter[str] = Counter()
        self._text: list[str] = []
        self.feed(_HIDDEN.sub("", html or ""))
        self.close()
        self._end_block()
        self.inputs, self.values = np.array(self.inputs, np.int32), np.array(self.values, np.float32)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            words = text.lower().split(" ")
            self.texts.append(text)
            self.inputs += self._open[-1][1]
            self.inputs.append(PATH_BUCKETS + WORD_BUCKETS + min(len(words).bit_length(), SIZE_BUCKETS) - 1)
            self.values += [1.0] * (len(self._open[-1][1]) + 1)
            # Words count by their share, so that long texts do not add up to a word of their own.
            words = set(map(_word_bucket, words))
            self.inputs += words
            self.values += [1 / len(words)] * len(words)
            self.ends.append(len(self.inputs))

    def _close_until(self, depth: int) -> None:
        while len(self._open) > depth:
            self._times_open[self._open.pop()[0]] -= 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._text.append(" ")
        elif tag not in INLINE:
            self._end_block()
        if tag in VOID:
            return
        if tag in _ENDS:
            # Inline elements left open do not keep a paragraph or an item open.
            last = len(self._open) - 1
            while self._open[last][0] in INLINE:
                last -= 1
            if self._open[last][0] in _ENDS[tag]:
                self._close_until(last)
        names = "" if tag in ("html", "body") else " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self._open.append((tag, self._open[-1][1] | _path_buckets(tag, names)))
        self._times_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self._times_open[tag]:
            last = len(self._open) - 1
            while self._open[last][0] != tag:
                last -= 1
            self._close_until(last)

    def handle_data(self, data: str) -> None:
        if not any(self._times_open[tag] for tag in UNSEEN):
            self._text.append(data)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Blocks:
    """Blocks of some pages, from step ``first`` on, in the order in which they are read.

    ``inputs`` and ``values`` are those of all blocks in a row, ``begins`` where each block's start, and
    ``places`` where it belongs in a table of (step, page).
    """

    def __init__(self, pages: list[Page], first: int, steps: int, backwards: bool):
        self.steps, self.pages = steps, len(pages)
        inputs, values, sizes, places = [], [], [], []
        for i, page in enumerate(pages):
            count = len(page.ends)
            low, high = first, min(first + steps, count)
            if backwards:
                low, high = max(count - high, 0), count - low
            if low < high:
                ends = np.array(page.ends[max(low - 1, 0) : high] if low else [0, *page.ends[:high]])
                step = np.arange(high - low)
                inputs.append(page.inputs[ends[0] : ends[-1]])
                values.append(page.values[ends[0] : ends[-1]])
                sizes.append(np.diff(ends))
                places.append((step[::-1] if backwards else step) * len(pages) + i)
        join = np.concatenate if inputs else lambda _: np.empty(0, np.int64)
        self.inputs, self.values, self.places = join(inputs), join(values)[:, None], join(places)
        self.begins = np.cumsum(np.append(0, join(sizes)))[:-1]


class Direction:
    """An LSTM that reads blocks in one direction and gives each a score; its weights are arrays."""

    def __init__(self, seed: int):
        draw = np.random.default_rng(seed).normal
        self.weights = {
            "inputs": draw(scale=0.1, size=(INPUTS, 4 * CELLS)),
            "cells": draw(scale=0.2, size=(CELLS, 4 * CELLS)),
            "gates": np.repeat([0.0, 1.0, 0.0, 0.0], CELLS),  # in, keep, out, new
            "score": draw(scale=0.2, size=CELLS),
        }
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def step(self, given: np.ndarray, hidden: np.ndarray, cell: np.ndarray) -> tuple[np.ndarray, ...]:
        gates = given + hidden @ self.weights["cells"]
        into, keep, out = np.split(_sigmoid(gates[:, : 3 * CELLS]), 3, axis=1)
        new = np.tanh(gates[:, 3 * CELLS :])
        cell = keep * cell + into * new
        return np.tanh(cell) * out, cell, into, keep, out, new

    def read(self, blocks: Blocks) -> np.ndarray:
        """What the inputs of each block add up to, as (step, page, gate)."""
        given = np.tile(self.weights["gates"], (blocks.steps * blocks.pages, 1))
        if len(blocks.places):
            given[blocks.places] += np.add.reduceat(self.weights["inputs"][blocks.inputs] * blocks.values, blocks.begins)
        return given.reshape(blocks.steps, blocks.pages, -1)

    def scores(self, blocks: Blocks, state: tuple) -> tuple[np.ndarray, tuple]:
        """Scores as (step, page), and the state to go on with."""
        scores = np.empty((blocks.steps, blocks.pages), np.float32)
        for t, now in enumerate(self.read(blocks)):
            state = self.step(now, *state)[:2]
            scores[t] = state[0] @ self.weights["score"]
        return scores, state

    def gradients(self, blocks: Blocks, push: Callable) -> dict[str, np.ndarray]:
        """Gradients of the weights; ``push`` turns all scores into their gradients."""
        w = self.weights
        given = self.read(blocks)
        start = np.zeros((given.shape[1], CELLS), np.float32)
        steps, hidden, cell = [], [start], [start]
        for now in given:
            steps.append(self.step(now, hidden[-1], cell[-1]))
            hidden.append(steps[-1][0])
            cell.append(steps[-1][1])
        all_hidden = np.stack(hidden)
        by_score = push(all_hidden[1:] @ w["score"])
        by_gates = np.empty_like(given)
        by_hidden, by_cell = np.zeros_like(start), np.zeros_like(start)
        for t in range(len(given) - 1, -1, -1):
            _, now, into, keep, out, new = steps[t]
            by_hidden = by_hidden + by_score[t][:, None] * w["score"]
            shown = np.tanh(now)
            by_cell = by_cell + by_hidden * out * (1 - shown**2)
            by_gates[t] = np.concatenate(
                [
                    by_cell * new * into * (1 - into),
                    by_cell * cell[t] * keep * (1 - keep),
                    by_hidden * shown * out * (1 - out),
                    by_cell * into * (1 - new**2),
                ],
                axis=1,
            )
            by_hidden, by_cell = by_gates[t] @ w["cells"].T, by_cell * keep
        by_inputs = np.zeros_like(w["inputs"])
        order = np.argsort(blocks.inputs, kind="stable")
        used, begins = np.unique(blocks.inputs[order], return_index=True)
        places = np.repeat(blocks.places, np.diff(np.append(blocks.begins, len(blocks.inputs))))
        by_inputs[used] = np.add.reduceat((by_gates.reshape(-1, 4 * CELLS)[places] * blocks.values)[order], begins)
        return {
            "inputs": by_inputs,
            "cells": np.tensordot(all_hidden[:-1], by_gates, ((0, 1), (0, 1))),
            "gates": by_gates.sum((0, 1)),
            "score": np.tensordot(all_hidden[1:], by_score, ((0, 1), (0, 1))),
        }


@dataclass
class BlockLabeller:
    """Tells which blocks of a page are main text."""

    forwards: Direction
    backwards: Direction

    def scores(self, pages: list[Page]) -> list[np.ndarray]:
        """A score for every block of each page, above 0 for main text.

        Blocks are read some at a time, so memory stays bounded for any length.
        """
        found = [np.zeros(len(page.texts)) for page in pages]
        longest = max((len(page.texts) for page in pages), default=0)
        for network, backwards in ((self.forwards, False), (self.backwards, True)):
            state = (np.zeros((len(pages), CELLS), np.float32),) * 2
            for first in range(0, longest, STEPS):
                steps = min(STEPS, longest - first)
                scores, state = network.scores(Blocks(pages, first, steps, backwards), state)
                for i, own in enumerate(found):
                    part = (own[::-1] if backwards else own)[first : first + steps]
                    part += scores[: len(part), i]
        return found

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The main text of every page: its blocks, parted by an empty line."""
        read = [Page(html) for html in pages]
        order = sorted(range(len(read)), key=lambda i: len(read[i].texts))
        texts = [""] * len(read)
        for at in range(0, len(order), PAGES):
            some = order[at : at + PAGES]
            for i, scores in zip(some, self.scores([read[i] for i in some])):
                texts[i] = "\n\n".join(text for text, score in zip(read[i].texts, scores) if score > 0)
        return texts


def fit_labeller(pages: list[str], *, passes: int = 6, seed: int = 0) -> BlockLabeller:
    """A labeller learned from pages whose main text is marked: each of its blocks holds ``MARK``.

    All pages are held in memory, so this is for some thousands of them.
    """
    rng = np.random.default_rng(seed)
    labels = [np.array([MARK in text for text in Page(page).texts], float) for page in pages]
    read = [Page(page.replace(MARK, "")) for page in pages]
    labeller = BlockLabeller(Direction(seed), Direction(seed + 1))
    weights = [w for d in (labeller.forwards, labeller.backwards) for w in d.weights.values()]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    by_length = sorted(range(len(read)), key=lambda i: len(read[i].texts))
    batches = [by_length[at : at + LEARNED_AT_ONCE] for at in range(0, len(read), LEARNED_AT_ONCE)]
    step = 0
    for _ in range(passes):
        for batch in rng.permutation(len(batches)):
            some = [read[i] for i in batches[batch]]
            longest = max(len(page.texts) for page in some)
            wanted, known = np.zeros((2, longest, len(some)), np.float32)
            for i, j in enumerate(batches[batch]):
                wanted[: len(labels[j]), i], known[: len(labels[j]), i] = labels[j], 1
            there, back = Blocks(some, 0, longest, False), Blocks(some, 0, longest, True)
            start = (np.zeros((len(some), CELLS), np.float32),) * 2
            # Both directions add up to one score, so each needs the other's.
            ends = known.sum(0).astype(int)

            def turned(scores: np.ndarray) -> np.ndarray:
                result = np.zeros_like(scores)
                for i, n in enumerate(ends):
                    result[:n, i] = scores[:n, i][::-1]
                return result

            other = turned(labeller.backwards.scores(back, start)[0])
            errors = []

            def push(scores: np.ndarray) -> np.ndarray:
                errors.append((_sigmoid(scores + other) - wanted) * known / known.sum())
                return errors[0]

            gradients = [*labeller.forwards.gradients(there, push).values()]
            gradients += labeller.backwards.gradients(back, lambda _: turned(errors[0])).values()
            step += 1
            rate = 0.025 * (1 - (step - 1) / (passes * len(batches)))
            for w, m, s, g in zip(weights, mean, square, gradients):  # Adam
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= rate * ((m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8) + DECAY * w)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, *, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page.

    Character references are decoded and white space inside a block becomes one space;
    blocks are parted by an empty line. A NULL, an empty page and one without main text
    give an empty text. A column named like ``text`` is replaced.
    """
    small_python_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def main_text(batch: pd.Series) -> pd.Series:
        return pd.Series(labeller.main_texts(batch.to_list()), dtype=object)

    return pages.withColumn(text, main_text(F.col(html)))
