"""A small causal self-attention language model in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ratingflow.llm.clusters import means, squared

#: Tokens of a context window, and how many of them a window after the first one scores.
WINDOW, STRIDE = 32, 24
WIDTH, HIDDEN = 16, 32
#: Classes of their own for the most frequent tokens, and shared ones for the rest.
SINGLE, SHARED = 96, 160
#: The next class is predicted in two steps: one of so many branches, then one of as many classes of that branch.
BRANCHES = 16
#: Neighbours that are told apart: the frequent tokens and the rest, before and after.
PLACES = 2 * (SINGLE + 1)
STEPS, BATCH, RATE = 500, 96, 0.01
#: Windows that are read at once, and tokens whose next class is weighed at once: what a core's cache holds.
SCORED, TOGETHER = 32, 4096

_DISTANCE = np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None]
_AHEAD = np.where(_DISTANCE < 0, np.float32(-1e9), np.float32(0))


def windows(lengths: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts that lie one after another.

    Returns the position of each window's tokens, whether they exist, and
    whether this window scores them; every token is scored by one window.
    """
    count = 1 + np.maximum(0, -(-(lengths - WINDOW) // stride))
    text = np.repeat(np.arange(len(lengths)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    within = number[:, None] * stride + np.arange(WINDOW)
    exists = within < lengths[text][:, None]
    scored = exists & ((number[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - stride))
    first = np.cumsum(lengths) - lengths
    return np.where(exists, first[text][:, None] + within, 0), exists, scored


def frequent(counts: np.ndarray) -> np.ndarray:
    """A number for each of the most frequent token ids, and ``SINGLE`` for all others."""
    own = np.full(len(counts), SINGLE)
    own[np.argsort(-counts, kind="stable")[:SINGLE]] = np.arange(min(SINGLE, len(counts)))
    return own


def neighbours(own: np.ndarray, given: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where a table of ids by ``PLACES`` counts each token's frequent neighbours, before and after it."""
    return np.concatenate([wanted * PLACES + own[given], given * PLACES + SINGLE + 1 + own[wanted]])


def classes(own: np.ndarray, around: np.ndarray) -> np.ndarray:
    """A class for each token id: its own, or one for tokens that stand in similar places.

    ``around`` counts the neighbours of each id.  Tokens with hardly any share
    the last class.
    """
    group = np.where(own < SINGLE, own, SINGLE + SHARED - 1)
    seen = np.flatnonzero((around.sum(axis=1) >= 8) & (own == SINGLE))
    if len(seen):
        places = np.sqrt(around[seen] / around[seen].sum(axis=1, keepdims=True))
        centres = means(places, SHARED - 1)
        group[seen] = SINGLE + squared(places, centres).argmin(axis=1)
    return group


def _slope(logits: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Slope of the negative log probability of the wanted entry, along the last axis."""
    d = np.exp(logits - logits.max(axis=-1, keepdims=True))
    d /= d.sum(axis=-1, keepdims=True)
    np.put_along_axis(d, wanted[..., None], np.take_along_axis(d, wanted[..., None], -1) - 1, -1)
    return d


def _log_chance(hidden: np.ndarray, out: np.ndarray, before: np.ndarray, given: np.ndarray,
                wanted: np.ndarray) -> np.ndarray:
    """Log probability of each wanted entry: ``hidden @ out`` plus the row of ``before`` for the given class."""
    logits = hidden @ out
    logits += np.take(before, given, axis=0, mode="clip")
    own = logits[np.arange(len(logits)), wanted]
    np.exp(logits, out=logits)  # tanh bounds the hidden values, so this stays finite
    return own - np.log(logits.sum(axis=1))


@dataclass
class Slopes:
    """Running averages of the slopes of weights and of their squares, which set the length of each step."""

    first: dict[str, np.ndarray]
    second: dict[str, np.ndarray]
    steps: int = 0

    @classmethod
    def of(cls, weights: dict[str, np.ndarray]) -> Slopes:
        return cls(*({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2)))

    def follow(self, weights: dict[str, np.ndarray], slopes: dict[str, np.ndarray], rate: float) -> None:
        """Take one step down."""
        self.steps += 1
        for name, slope in slopes.items():
            self.first[name] += 0.1 * (slope - self.first[name])
            self.second[name] += 0.01 * (slope * slope - self.second[name])
            weights[name] -= (rate * (self.first[name] / (1 - 0.9 ** self.steps))
                              / (np.sqrt(self.second[name] / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)


@dataclass
class Model:
    """Attention over the classes of earlier tokens, which predicts the next class.

    ``group`` is the class of each token id, and ``share`` the log probability
    of the id within its class, from counts over the whole corpus.
    ``follows`` holds the log frequency of each class after each other one,
    also over the whole corpus; attention learns what earlier tokens add to it.
    A prediction is the branch of the next class and then the class within it,
    so a token costs two choices among ``BRANCHES`` rather than one among all.
    """

    group: np.ndarray
    share: np.ndarray
    follows: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, counts: np.ndarray, group: np.ndarray, pairs: np.ndarray) -> Model:
        """An untrained model from counts of ids, their classes, and counts of a class after another."""
        smooth = counts + 0.1
        share = np.log(smooth / np.bincount(group, smooth, SINGLE + SHARED)[group])
        rng, n = np.random.default_rng(5), SINGLE + SHARED
        shapes = {"embed": (n, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH), "value": (WIDTH, WIDTH),
                  "own": (WIDTH, HIDDEN), "seen": (WIDTH, HIDDEN), "out": (HIDDEN, n), "branch": (HIDDEN, BRANCHES)}
        weights = {k: (rng.standard_normal(s) / s[0] ** 0.5).astype(np.float32) for k, s in shapes.items()}
        weights["embed"] *= np.float32(n ** 0.5)
        for name in ("out", "branch"):
            weights[name] *= np.float32(0.1)
        mass = np.bincount(group, smooth, n)
        follows = pairs + 5 * mass / mass.sum() + 1e-3
        follows = np.log(follows / follows.sum(axis=1, keepdims=True)).astype(np.float32)
        weights |= {"near": np.zeros(WINDOW, np.float32), "bias": np.zeros(n, np.float32)}
        return cls(group, share.astype(np.float32), follows, weights)

    def _branches(self) -> np.ndarray:
        """Log frequency of each branch after each class."""
        return np.log(np.exp(self.follows).reshape(len(self.follows), BRANCHES, -1).sum(axis=2))

    def _projected(self) -> list[np.ndarray]:
        """What each class asks, offers, passes on and keeps: one row for each class."""
        w = self.weights
        return [w["embed"] @ w[name] for name in ("query", "key", "value", "own")]

    def _hidden(self, classes: np.ndarray, projected: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        w = self.weights
        q, k, v, own = (np.take(rows, classes, axis=0, mode="clip") for rows in projected)
        a = q @ k.transpose(0, 2, 1)
        a *= np.float32(WIDTH ** -0.5)
        a += w["near"][np.maximum(_DISTANCE, 0)] + _AHEAD
        np.minimum(a, np.float32(60), out=a)
        np.exp(a, out=a)
        a /= a.sum(axis=2, keepdims=True)
        z = a @ v
        own += (z.reshape(-1, WIDTH) @ w["seen"]).reshape(own.shape)
        return q, k, v, a, z, np.tanh(own, out=own)

    def train(self, given: np.ndarray, wanted: np.ndarray, counted: np.ndarray, steps: int | None = None,
              most: float = RATE, slopes: Slopes | None = None) -> None:
        """Fit to windows of token ids: ``given`` ones, the next ones, and which count.

        Without ``steps`` every window is read once.  ``slopes`` carries the
        averages of earlier calls on, so that windows can come in portions.
        """
        given, wanted = self.group[given], self.group[wanted]
        w, n = self.weights, len(self.follows)
        slopes = slopes or Slopes.of(w)
        rng = np.random.default_rng(6)
        branches, size = self._branches(), n // BRANCHES
        once = None if steps else rng.permutation(len(given))
        steps = steps or -(-len(given) // BATCH)
        flat = lambda t: t.reshape(-1, t.shape[-1])
        for step in range(1, steps + 1):
            own = rng.integers(0, len(given), BATCH) if once is None else once[(step - 1) * BATCH:step * BATCH]
            c, y, m = given[own], wanted[own], counted[own]
            x = w["embed"][c]
            q, k, v, a, z, h = self._hidden(c, self._projected())
            weight = (m / max(m.sum(), 1)).reshape(-1, 1).astype(np.float32)
            before, hidden = c.ravel(), flat(h)
            branch, leaf = np.divmod(y.ravel(), size)
            d_branch = _slope(hidden @ w["branch"] + branches[before], branch) * weight
            g = {"out": np.zeros_like(w["out"]), "bias": np.zeros_like(w["bias"]), "branch": hidden.T @ d_branch}
            dh = d_branch @ w["branch"].T
            # Tokens that share a branch share its weights.
            order = np.argsort(branch.astype(np.uint8), kind="stable")
            for b, some in enumerate(np.split(order, np.cumsum(np.bincount(branch, minlength=BRANCHES))[:-1])):
                part = slice(b * size, (b + 1) * size)
                d = _slope(hidden[some] @ w["out"][:, part] + w["bias"][part] + self.follows[before[some], part],
                           leaf[some]) * weight[some]
                g["out"][:, part], g["bias"][part] = hidden[some].T @ d, d.sum(0)
                dh[some] += d @ w["out"][:, part].T
            dh = dh.reshape(h.shape) * (1 - h * h)
            g |= {"own": flat(x).T @ flat(dh), "seen": flat(z).T @ flat(dh)}
            dz = (flat(dh) @ w["seen"].T).reshape(z.shape)
            da = dz @ v.transpose(0, 2, 1)
            ds = a * (da - (da * a).sum(axis=2, keepdims=True))
            g["near"] = np.bincount(np.maximum(_DISTANCE, 0).ravel(), ds.sum(0).ravel(), WINDOW).astype(np.float32)
            ds *= np.float32(WIDTH ** -0.5)
            dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dz
            g |= {name: flat(x).T @ flat(t) for name, t in (("query", dq), ("key", dk), ("value", dv))}
            dx = sum(flat(t) @ w[name].T for name, t in (("own", dh), ("query", dq), ("key", dk), ("value", dv)))
            places = before[:, None] * WIDTH + np.arange(WIDTH)
            g["embed"] = np.bincount(places.ravel(), dx.ravel(), n * WIDTH).reshape(n, WIDTH).astype(np.float32)
            slopes.follow(w, g, most * min(1, 2 * (1 - step / (steps + 1))))

    def score(self, given: np.ndarray, wanted: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log probability of each wanted token of the joined texts.

        ``given`` and ``wanted`` are token ids, each wanted one the next after
        the given one at its place.
        """
        at, _, scored = windows(lengths)
        given, target = self.group[given], self.group[wanted]
        hidden = np.empty((len(given), HIDDEN), np.float32)
        projected = self._projected()
        for k in range(0, len(at), SCORED):
            own = scored[k:k + SCORED]
            hidden[at[k:k + SCORED][own]] = self._hidden(given[at[k:k + SCORED]], projected)[-1][own]

        size = len(self.follows) // BRANCHES
        branch, leaf = target // size, target % size
        out, branches = self.share[wanted].astype(np.float64), self._branches()
        for k in range(0, len(out), TOGETHER):
            some = slice(k, k + TOGETHER)
            out[some] += _log_chance(hidden[some], self.weights["branch"], branches, given[some], branch[some])
        # Tokens that share a branch share its weights.
        order = np.argsort(branch.astype(np.uint8), kind="stable")
        ends = np.cumsum(np.bincount(branch, minlength=BRANCHES))
        follows = self.follows + self.weights["bias"]
        for b, end in enumerate(ends):
            own = slice(b * size, (b + 1) * size)
            weights, before = self.weights["out"][:, own], np.ascontiguousarray(follows[:, own])
            for k in range(ends[b - 1] if b else 0, end, TOGETHER):
                place = order[k:min(k + TOGETHER, end)]
                out[place] += _log_chance(hidden[place], weights, before, given[place], leaf[place])
        return out
