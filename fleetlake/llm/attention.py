"""A small causal self-attention language model over subword ids, in NumPy.

One attention layer looks back over a window of ids. A hidden layer turns what
it finds into the weights of a few word lists (distributions over all ids), and
the next id's probability is the weighted mean of its probabilities in them. So
a token costs a few dozen multiplications instead of one for every id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ids in a window; windows advance by half of it, so every scored id but those near a text's start sees at least half.
WINDOW = 32
STEP = WINDOW // 2
WIDTH, HIDDEN, LISTS = 24, 64, 96
#: Blocks of ``STEP`` ids that are scored together; their arrays fit a processor's cache.
BATCH = 128
#: Smaller probabilities count as this much in training, so that their products don't vanish.
LEAST = np.float32(1e-15)
#: Windows that a training step learns from, at least, and steps until a learner moves at its full rate.
LEAST_WINDOWS, WARM_UP = 64, 20


@dataclass
class Attention:
    """Weights by name; ids run from 0 to the width of ``lists``, and the id after them starts a text."""

    weights: dict[str, np.ndarray]

    @property
    def start(self) -> int:
        return self.weights["lists"].shape[1]


def new_model(frequencies: np.ndarray, seed: int = 1) -> Attention:
    """An untrained model whose word lists all start near the given id frequencies."""
    rng = np.random.default_rng(seed)

    def drawn(*shape: int, scale: float | None = None) -> np.ndarray:
        return (rng.standard_normal(shape) * (scale or shape[0] ** -0.5)).astype(np.float32)

    n = len(frequencies)
    lists = np.log((frequencies + 0.5) / (frequencies + 0.5).sum()).astype(np.float32)
    return Attention({
        "ids": drawn(n + 1, WIDTH, scale=0.5), "distance": np.zeros(WINDOW, np.float32),
        "query": drawn(WIDTH, WIDTH), "key": drawn(WIDTH, WIDTH), "value": drawn(WIDTH, WIDTH),
        "own": drawn(WIDTH, HIDDEN), "seen": drawn(WIDTH, HIDDEN), "hidden": np.zeros(HIDDEN, np.float32),
        "out": drawn(HIDDEN, LISTS), "choice": np.zeros(LISTS, np.float32), "lists": lists + drawn(LISTS, n, scale=0.5),
    })


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    x /= x.sum(axis=-1, keepdims=True)
    return x


def _totals(places: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows at each place from 0 to ``size``."""
    order = np.argsort(places, kind="stable")
    ordered = places[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    total = np.zeros((size, rows.shape[1]), np.float32)
    total[ordered[first]] = np.add.reduceat(rows[order], first, axis=0)
    return total


def _gradients(model: Attention, inputs: np.ndarray, targets: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss (in nats) and gradients over whole windows."""
    w = model.weights
    n, size = inputs.shape
    away = np.arange(size)[:, None] - np.arange(size)
    x, targets = w["ids"][inputs.ravel()], targets.ravel()
    windows, flat = lambda y: y.reshape(n, size, -1), lambda y: y.reshape(n * size, -1)
    q, k, v = (windows(x @ w[name]) for name in ("query", "key", "value"))
    scale = np.float32(WIDTH**-0.5)
    a = _softmax(q @ k.transpose(0, 2, 1) * scale + np.where(away < 0, np.float32(-1e9), w["distance"][np.maximum(away, 0)]))
    c = flat(a @ v)
    hidden = np.maximum(x @ w["own"] + c @ w["seen"] + w["hidden"], 0)
    choice, lists = (np.maximum(_softmax(y), LEAST) for y in (hidden @ w["out"] + w["choice"], w["lists"]))
    share = np.ascontiguousarray(lists.T)[targets]
    share *= choice
    total = np.maximum(share.sum(axis=-1, keepdims=True), np.float32(1e-30))
    share /= total * np.float32(len(targets))

    g = {"lists": share.sum(axis=0)[:, None] * lists - _totals(targets, share, lists.shape[1]).T}
    d_choice = choice / np.float32(len(targets)) - share
    g["out"], g["choice"] = hidden.T @ d_choice, d_choice.sum(axis=0)
    d_hidden = d_choice @ w["out"].T * (hidden > 0)
    g["own"], g["seen"], g["hidden"] = x.T @ d_hidden, c.T @ d_hidden, d_hidden.sum(axis=0)
    d_c = windows(d_hidden @ w["seen"].T)
    d_v, d_a = a.transpose(0, 2, 1) @ d_c, d_c @ v.transpose(0, 2, 1)
    d_s = a * (d_a - (d_a * a).sum(axis=-1, keepdims=True))
    g["distance"] = np.bincount(np.maximum(away, 0).ravel(), d_s.sum(axis=0).ravel(), WINDOW)
    d_q, d_k = d_s @ k * scale, d_s.transpose(0, 2, 1) @ q * scale
    d_x = d_hidden @ w["own"].T
    for name, d in (("query", d_q), ("key", d_k), ("value", d_v)):
        g[name] = x.T @ flat(d)
        d_x += flat(d) @ w[name].T
    g["ids"] = _totals(inputs.ravel(), d_x, len(w["ids"]))
    return float(-np.log(total).mean()), g


class Learner:
    """Improves a model's weights by Adam, a few windows of ids at a time."""

    def __init__(self, model: Attention, rate: float, seed: int = 2):
        self.model, self.rate, self.steps = Attention(dict(model.weights)), rate, 0
        #: In double precision, where squares of small gradients don't become slow subnormal numbers.
        self.first, self.second = ({k: np.zeros(x.shape) for k, x in model.weights.items()} for _ in range(2))
        self.rng = np.random.default_rng(seed)
        #: A step costs time for every entry of the word lists, so it learns from at least as many ids.
        self.batch = max(LEAST_WINDOWS, model.start // WINDOW)

    def __call__(self, ids: np.ndarray, starts: np.ndarray) -> None:
        """Learn once from every id of some texts; ``starts`` say where each text starts in ``ids``."""
        stream = np.insert(ids, starts, self.model.start)
        windows = -(-(len(stream) - 1) // WINDOW)
        stream = np.append(stream, np.full(windows * WINDOW + 1 - len(stream), self.model.start))
        order = self.rng.permutation(windows)
        for some in np.array_split(order, -(-windows // self.batch)) if windows else ():
            at = some[:, None] * WINDOW + np.arange(WINDOW + 1)
            self._step(stream[at[:, :-1]], np.minimum(stream[at[:, 1:]], self.model.start - 1))

    def _step(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        self.steps += 1
        now = self.rate * min(1, self.steps / WARM_UP)
        for k, d in _gradients(self.model, inputs, targets)[1].items():
            first, second = self.first[k], self.second[k]
            first += 0.1 * (d - first)
            second += 0.01 * (np.square(d, dtype=float) - second)
            move = first / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-8)
            self.model.weights[k] = (self.model.weights[k] - now / (1 - 0.9**self.steps) * move).astype(np.float32)


class Scorer:
    """Log-probabilities of ids under a trained model."""

    def __init__(self, model: Attention):
        w = self.weights = model.weights
        self.start = model.start
        self.prior = np.exp(w["choice"])
        self.lists = np.ascontiguousarray(_softmax(w["lists"]).T) * self.prior
        self.parts = {k: w["ids"] @ w[k] for k in ("query", "key", "value", "own")}
        self.parts["own"] = self.parts["own"] + w["hidden"]
        self.parts["query"] = self.parts["query"] * np.float32(WIDTH**-0.5)
        away = np.arange(STEP, WINDOW)[:, None] - np.arange(WINDOW)
        self.bias = np.where(away < 0, np.float32(-1e9), w["distance"][np.maximum(away, 0)])

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each text; ``offsets`` say where the texts start in ``ids``.

        Texts are laid out in blocks of ``STEP`` ids. A block's ids look at those
        before them in it and at the whole block before, and are scored once.
        """
        counts = np.diff(offsets)
        blocks = -(-counts // STEP)
        first = np.concatenate(([0], np.cumsum(blocks)))
        inputs = np.full(first[-1] * STEP, self.start, np.int64)
        targets = np.full(len(inputs), -1, np.int64)
        at = np.arange(len(ids)) + np.repeat(first[:-1] * STEP - offsets[:-1], counts)
        targets[at] = ids
        inputs[1:] = np.where(targets[:-1] < 0, self.start, targets[:-1])
        opening = first[:-1][blocks > 0]
        inputs[opening * STEP] = self.start
        fresh = np.zeros(first[-1], bool)
        fresh[opening] = True
        inputs, targets = inputs.reshape(-1, STEP), targets.reshape(-1, STEP)
        out = np.zeros(len(inputs))
        for begin in range(0, len(inputs), BATCH):
            out[begin : begin + BATCH] = self._blocks(inputs, targets[begin : begin + BATCH], fresh[begin : begin + BATCH], begin)
        total = np.concatenate(([0], np.cumsum(out)))
        return total[first[1:]] - total[first[:-1]]

    def _blocks(self, inputs: np.ndarray, targets: np.ndarray, fresh: np.ndarray, begin: int) -> np.ndarray:
        w, own = self.weights, inputs[begin : begin + len(targets)]
        before = inputs[np.maximum(np.arange(begin - 1, begin + len(targets) - 1), 0)]
        window = np.concatenate((before, own), axis=1)
        scores = self.parts["query"][own] @ self.parts["key"][window].transpose(0, 2, 1)
        scores += self.bias
        scores[fresh, :, :STEP] = -1e9
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        seen = scores @ self.parts["value"][window]
        seen /= scores.sum(axis=-1, keepdims=True)
        hidden = seen.reshape(-1, WIDTH) @ w["seen"]
        hidden += self.parts["own"][own.ravel()]
        np.maximum(hidden, 0, out=hidden)
        choice = hidden @ w["out"]
        choice -= choice.max(axis=-1, keepdims=True)
        np.exp(choice, out=choice)
        real = targets.ravel() >= 0
        likely = np.einsum("ij,ij->i", choice, self.lists[np.maximum(targets.ravel(), 0)]) / (choice @ self.prior)
        return np.where(real, np.log(np.maximum(likely, 1e-30)), 0).reshape(targets.shape).sum(axis=1, dtype=float)
