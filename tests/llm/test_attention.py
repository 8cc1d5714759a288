"""The attention model against a plain version, one token at a time."""

from __future__ import annotations

import numpy as np
import pytest

from ratingflow.llm.attention import BRANCHES, SHARED, SINGLE, STRIDE, WIDTH, WINDOW, Model, windows

IDS, CLASSES = 400, SINGLE + SHARED


@pytest.fixture(scope="module")
def model() -> Model:
    rng = np.random.default_rng(3)
    counts, group = rng.integers(1, 50, IDS), rng.permutation(np.arange(IDS) % CLASSES)
    made = Model.start(counts, group, rng.integers(0, 9, (CLASSES, CLASSES)).astype(float))
    lengths = np.full(60, 50)
    given, wanted = rng.integers(0, IDS, (2, lengths.sum()))
    at, exists, _ = windows(lengths)
    made.train(given[at], wanted[at], exists, steps=20)
    return made


def plain_score(model: Model, before: list[int], wanted: int) -> float:
    """Log probability of one token after the ones before it in its window."""
    w, c = model.weights, model.group[before]
    x = w["embed"][c].astype(float)
    weight = np.array([x[-1] @ w["query"] @ (y @ w["key"]) / WIDTH ** 0.5 + w["near"][len(x) - 1 - k]
                       for k, y in enumerate(x)])
    weight = np.exp(weight) / np.exp(weight).sum()
    hidden = np.tanh(x[-1] @ w["own"] + (weight @ x @ w["value"]) @ w["seen"])
    follows = model.follows[c[-1]].astype(float)
    leaves = np.exp(hidden @ w["out"] + w["bias"] + follows).reshape(BRANCHES, -1)
    branches = np.exp(hidden @ w["branch"]) * np.exp(follows).reshape(BRANCHES, -1).sum(axis=1)
    branch, leaf = divmod(model.group[wanted], CLASSES // BRANCHES)
    return (np.log(branches[branch] / branches.sum()) + np.log(leaves[branch, leaf] / leaves[branch].sum())
            + model.share[wanted])


def test_scores_equal_a_plain_version(model):
    rng = np.random.default_rng(4)
    lengths = np.array([1, 70, 5, WINDOW, WINDOW + 1])
    given, wanted = rng.integers(0, IDS, (2, lengths.sum()))
    want, first = [], 0
    for n in lengths:
        for k in range(n):
            # A window after the first one begins at a multiple of the stride and scores its last tokens.
            begin = 0 if k < WINDOW else ((k - WINDOW) // STRIDE + 1) * STRIDE
            want.append(plain_score(model, given[first + begin:first + k + 1], wanted[first + k]))
        first += n
    assert np.allclose(model.score(given, wanted, lengths), want, atol=1e-4)


def test_chances_of_all_next_tokens_sum_to_one(model):
    before = np.array([7, 300, 7, 12])
    given = np.tile(before, IDS)
    wanted = np.tile(before, IDS)
    wanted[3::4] = np.arange(IDS)
    chances = np.exp(model.score(given, wanted, np.full(IDS, 4))[3::4])
    assert chances.sum() == pytest.approx(1, abs=1e-5)


def test_no_texts_have_no_scores(model):
    none = np.zeros(0, np.int64)
    assert len(model.score(none, none, none)) == 0
