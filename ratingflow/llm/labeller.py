"""A recurrent labeller of page blocks, in numpy.

Two LSTMs read the blocks of a page, one from the top and one from the bottom,
so each block is judged by all that stands around it.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa

from ratingflow.llm.blocks import Block, Paths
from ratingflow.llm.words import words_of

BUCKETS, MARK, WORD, NUMBERS, HIDDEN = 4096, 16, 8, 4, 24
INPUTS = 2 * MARK + WORD + NUMBERS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Leaves:
    """The blocks of some pages as numbers."""

    sizes: np.ndarray
    path: np.ndarray
    parent: list[int]
    mark: np.ndarray
    mark_path: np.ndarray
    word: np.ndarray
    word_block: np.ndarray
    words: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, pages: list[list[Block]], paths: Paths) -> Leaves:
        blocks = [b for page in pages for b in page]
        texts = [b.text for b in blocks]
        found = [(w.hash % np.uint64(BUCKETS), np.diff(w.first)) for _, _, w in words_of(pa.array(texts, pa.large_string()))]
        word = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in found)]).astype(np.int64)
        count = np.concatenate([np.zeros(0, np.int64), *(c for _, c in found)])
        marks = [(crc32(m.encode()) % BUCKETS, k) for k, added in enumerate(paths.added) for m in added]
        marks = np.array(marks, np.int64).reshape(-1, 2)
        stops = np.array([sum(map(t.count, ".,!?;")) for t in texts], np.float32)
        size = np.array([len(t) for t in texts], np.float32)
        numbers = np.stack([np.log1p(size) / 8, stops / np.maximum(count, 1), np.minimum(stops, 3) / 3,
                            np.array([b.linked for b in blocks], np.float32)], 1).astype(np.float32)
        return cls(np.array([len(p) for p in pages], np.int64), np.array([b.path for b in blocks], np.int64), paths.parent,
                   marks[:, 0], marks[:, 1], word, np.repeat(np.arange(len(count)), count), np.maximum(count, 1), numbers)

    def steps(self, backwards: bool) -> list[np.ndarray]:
        """The blocks that each step reads, one per page that is long enough; longest pages first."""
        order = np.argsort(-self.sizes, kind="stable")
        size, first = self.sizes[order], (np.cumsum(self.sizes) - self.sizes)[order]
        longer = np.searchsorted(-size, -np.arange(size.max(initial=0)), "left")
        return [first[:n] + (size[:n] - 1 - t if backwards else t) for t, n in enumerate(longer)]


class BlockLabeller:
    """Probability of each block of a page to be main text."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        draw = lambda *shape, scale: r.normal(0, scale, shape).astype(np.float32)
        self.p = {"marks": draw(BUCKETS, MARK, scale=0.1), "words": draw(BUCKETS, WORD, scale=0.1),
                  "out": draw(2 * HIDDEN + INPUTS, scale=0.1), "bias": np.zeros(1, np.float32)}
        for side in "ab":
            self.p |= {f"in_{side}": draw(INPUTS, 4 * HIDDEN, scale=INPUTS ** -0.5),
                       f"back_{side}": draw(HIDDEN, 4 * HIDDEN, scale=HIDDEN ** -0.5),
                       f"gate_{side}": np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.updates = 0

    def _inputs(self, x: Leaves) -> np.ndarray:
        own = np.zeros((len(x.parent), MARK), np.float32)
        np.add.at(own, x.mark_path, self.p["marks"][x.mark])
        whole = own.copy()
        for k in range(1, len(whole)):
            whole[k] += whole[x.parent[k]]
        words = np.zeros((len(x.path), WORD), np.float32)
        np.add.at(words, x.word_block, self.p["words"][x.word])
        return np.concatenate([whole[x.path], own[x.path], words / x.words[:, None], x.numbers], 1).astype(np.float32)

    def _read(self, side: str, inputs: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, list]:
        """Hidden states of one LSTM for all blocks, and what learning needs of each step."""
        given = inputs @ self.p[f"in_{side}"] + self.p[f"gate_{side}"]
        states, kept = np.zeros((len(inputs), HIDDEN), np.float32), []
        h = c = np.zeros((len(steps[0]) if steps else 0, HIDDEN), np.float32)
        for at in steps:
            before, cell = h[:len(at)], c[:len(at)]
            gates = given[at] + before @ self.p[f"back_{side}"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            c = f * cell + i * g
            bent = np.tanh(c)
            h = o * bent
            states[at] = h
            kept.append((at, before, cell, i, f, o, g, bent))
        return states, kept

    def _unread(self, side: str, wanted: np.ndarray, kept: list, inputs: np.ndarray, slope: dict) -> np.ndarray:
        """Carry the slopes of the hidden states back to the inputs, through all steps."""
        gates = np.zeros((len(inputs), 4 * HIDDEN), np.float32)
        back = np.zeros_like(self.p[f"back_{side}"])
        dh = dc = np.zeros((0, HIDDEN), np.float32)
        for at, before, cell, i, f, o, g, bent in reversed(kept):
            grown = np.zeros((len(at) - len(dh), HIDDEN), np.float32)
            dh, dc = np.concatenate([dh, grown]) + wanted[at], np.concatenate([dc, grown])
            dc = dc + dh * o * (1 - bent * bent)
            d = np.concatenate([dc * g * i * (1 - i), dc * cell * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g * g)], 1)
            gates[at] = d
            back += before.T @ d
            dh, dc = d @ self.p[f"back_{side}"].T, dc * f
        slope[f"back_{side}"], slope[f"in_{side}"], slope[f"gate_{side}"] = back, inputs.T @ gates, gates.sum(0)
        return gates @ self.p[f"in_{side}"].T

    def _seen(self, x: Leaves) -> tuple[np.ndarray, list, np.ndarray]:
        inputs = self._inputs(x)
        sides = [self._read(side, inputs, x.steps(side == "b")) for side in "ab"]
        return inputs, [kept for _, kept in sides], np.concatenate([*(s for s, _ in sides), inputs], 1)

    def label(self, x: Leaves) -> np.ndarray:
        return _sigmoid(self._seen(x)[2] @ self.p["out"] + self.p["bias"])

    def learn(self, x: Leaves, main: np.ndarray, rate: float) -> float:
        """One step on some pages whose main blocks are known; returns the mean log loss before it."""
        inputs, kept, seen = self._seen(x)
        guess = _sigmoid(seen @ self.p["out"] + self.p["bias"])
        error = ((guess - main) / len(main)).astype(np.float32)
        slope = {"out": seen.T @ error, "bias": error.sum(keepdims=True)}
        wanted = error[:, None] * self.p["out"][None]
        to_inputs = wanted[:, 2 * HIDDEN:]
        for k, side in enumerate("ab"):
            to_inputs = to_inputs + self._unread(side, wanted[:, k * HIDDEN:(k + 1) * HIDDEN], kept[k], inputs, slope)
        whole, own = np.zeros((2, len(x.parent), MARK), np.float32)
        np.add.at(whole, x.path, to_inputs[:, :MARK])
        np.add.at(own, x.path, to_inputs[:, MARK:2 * MARK])
        for k in range(len(whole) - 1, 0, -1):
            whole[x.parent[k]] += whole[k]
        slope["marks"], slope["words"] = np.zeros_like(self.p["marks"]), np.zeros_like(self.p["words"])
        np.add.at(slope["marks"], x.mark, (whole + own)[x.mark_path])
        np.add.at(slope["words"], x.word, (to_inputs[:, 2 * MARK:2 * MARK + WORD] / x.words[:, None])[x.word_block])
        self._update(slope, rate)
        return float(-np.log(np.where(main > 0, guess, 1 - guess) + 1e-9).mean())

    def _update(self, slope: dict[str, np.ndarray], rate: float) -> None:
        """A step of Adam."""
        self.updates += 1
        for name, d in slope.items():
            mean, square = self.moments[name]
            mean += 0.1 * (d - mean)
            square += 0.01 * (d * d - square)
            self.p[name] -= (rate * mean / (1 - 0.9 ** self.updates)
                             / (np.sqrt(square / (1 - 0.99 ** self.updates)) + 1e-7)).astype(np.float32)
