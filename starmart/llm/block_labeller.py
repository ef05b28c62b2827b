"""A bidirectional LSTM in numpy that labels every item of a sequence as wanted or not.

An item has two bags of numbered features. Each number has a vector. The first
bag, of few numbers, adds its vectors up, scaled by the root of their number; the
second, which may be long and repetitive, averages them. One network reads the
items forwards and another backwards, so a label depends on the whole sequence.
The first bag also speaks for itself, so that long uniform stretches do not
drift away from it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BUCKETS = 4096
"""Different numbers in a bag."""
WIDTH = 16
HIDDEN = 16


@dataclass
class Sequences:
    """Sequences of items: their lengths, and for each of two bags all items' numbers and how many each item has."""

    lengths: np.ndarray
    bags: tuple[np.ndarray, np.ndarray]
    sizes: tuple[np.ndarray, np.ndarray]

    def take(self, chosen: np.ndarray) -> Sequences:
        """Some of the sequences, in the given order."""
        items = spread(np.cumsum(self.lengths)[chosen] - self.lengths[chosen], self.lengths[chosen])
        bags, sizes = [], []
        for bag, size in zip(self.bags, self.sizes, strict=True):
            bags.append(bag[spread((np.cumsum(size) - size)[items], size[items])])
            sizes.append(size[items])
        return Sequences(self.lengths[chosen], tuple(bags), tuple(sizes))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _scale(size: np.ndarray, bag: int) -> np.ndarray:
    """What the sum of a bag's vectors is divided by."""
    size = np.maximum(size, 1).astype(np.float32)[:, None]
    return size if bag else np.sqrt(size)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fresh_weights(seed: int = 7) -> dict[str, np.ndarray]:
    """Small random weights; the gates that keep the memory start open."""
    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.15, shape).astype(np.float32)

    weights = {"bag0": draw(BUCKETS, WIDTH), "bag1": draw(BUCKETS, WIDTH), "out": draw(2 * HIDDEN), "own": draw(WIDTH), "out_bias": np.zeros(1, np.float32)}
    for way in ("ahead", "back"):
        weights |= {f"{way}_in": draw(2 * WIDTH, 4 * HIDDEN), f"{way}_state": draw(HIDDEN, 4 * HIDDEN), f"{way}_bias": np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)}
    return weights


def _read(inputs: np.ndarray, weights: dict[str, np.ndarray], way: str) -> tuple[np.ndarray, list]:
    """States after every step of all sequences at once (step, sequence, unit), and what learning needs of each step."""
    gates_in = inputs @ weights[f"{way}_in"] + weights[f"{way}_bias"]
    state = memory = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states, steps = [], []
    for step in gates_in:
        gates = step + state @ weights[f"{way}_state"]
        opened = _sigmoid(gates[:, : 3 * HIDDEN])
        new = np.tanh(gates[:, 3 * HIDDEN :])
        before, earlier = memory, state
        memory = opened[:, HIDDEN : 2 * HIDDEN] * memory + opened[:, :HIDDEN] * new
        shown = np.tanh(memory)
        state = opened[:, 2 * HIDDEN :] * shown
        states.append(state)
        steps.append((opened, new, before, shown, earlier))
    return np.stack(states), steps


def _learn(inputs: np.ndarray, steps: list, to_states: np.ndarray, weights: dict[str, np.ndarray], way: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Gradients of the inputs and the weights, going back through the steps."""
    to_gates = np.empty((*inputs.shape[:2], 4 * HIDDEN), np.float32)
    to_state = to_memory = np.zeros(to_states.shape[1:], np.float32)
    for t in reversed(range(len(steps))):
        opened, new, before, shown, _ = steps[t]
        entry, keep, show = (opened[:, k * HIDDEN : (k + 1) * HIDDEN] for k in range(3))
        to_state = to_state + to_states[t]
        to_memory = to_memory + to_state * show * (1 - shown**2)
        to_gates[t] = np.concatenate((to_memory * new * entry * (1 - entry), to_memory * before * keep * (1 - keep), to_state * shown * show * (1 - show), to_memory * entry * (1 - new**2)), axis=1)
        to_memory = to_memory * keep
        to_state = to_gates[t] @ weights[f"{way}_state"].T
    flat = to_gates.reshape(-1, 4 * HIDDEN)
    earlier = np.concatenate([s[4] for s in steps])
    return to_gates @ weights[f"{way}_in"].T, {f"{way}_in": inputs.reshape(-1, 2 * WIDTH).T @ flat, f"{way}_state": earlier.T @ flat, f"{way}_bias": flat.sum(axis=0)}


class Batch:
    """Sequences side by side, filled up at their ends, and their items' places in forward and backward reading."""

    def __init__(self, sequences: Sequences, weights: dict[str, np.ndarray]):
        self.sequences, self.weights = sequences, weights
        lengths = sequences.lengths
        self.column = np.repeat(np.arange(len(lengths)), lengths)
        self.row = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.back_row = np.repeat(lengths, lengths) - 1 - self.row
        items = np.zeros((len(self.row), 2 * WIDTH), np.float32)
        for k in range(2):
            size = sequences.sizes[k]
            filled = np.flatnonzero(size)
            if len(filled):
                sums = np.add.reduceat(weights[f"bag{k}"][sequences.bags[k]], (np.cumsum(size) - size)[filled])
                items[filled, k * WIDTH : (k + 1) * WIDTH] = sums / _scale(size[filled], k)
        self.items = items
        shape = (int(lengths.max()), len(lengths), 2 * WIDTH)
        self.ahead, self.back = np.zeros(shape, np.float32), np.zeros(shape, np.float32)
        self.ahead[self.row, self.column] = items
        self.back[self.back_row, self.column] = items
        ahead, self.ahead_steps = _read(self.ahead, weights, "ahead")
        back, self.back_steps = _read(self.back, weights, "back")
        self.states = np.concatenate((ahead[self.row, self.column], back[self.back_row, self.column]), axis=1)

    def chances(self) -> np.ndarray:
        """For each item, how likely it is wanted."""
        return _sigmoid(self.states @ self.weights["out"] + self.items[:, :WIDTH] @ self.weights["own"] + self.weights["out_bias"])

    def gradients(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        error = ((self.chances() - labels) / len(labels)).astype(np.float32)
        grads = {"out": error @ self.states, "own": error @ self.items[:, :WIDTH], "out_bias": error.sum(keepdims=True)}
        to_items = np.zeros_like(self.items)
        to_items[:, :WIDTH] = error[:, None] * self.weights["own"]
        for k, (way, inputs, steps, row) in enumerate((("ahead", self.ahead, self.ahead_steps, self.row), ("back", self.back, self.back_steps, self.back_row))):
            to_states = np.zeros((*inputs.shape[:2], HIDDEN), np.float32)
            to_states[row, self.column] = error[:, None] * self.weights["out"][k * HIDDEN : (k + 1) * HIDDEN]
            to_inputs, more = _learn(inputs, steps, to_states, self.weights, way)
            to_items += to_inputs[row, self.column]
            grads |= more
        for k in range(2):
            size = self.sequences.sizes[k]
            each = to_items[:, k * WIDTH : (k + 1) * WIDTH] / _scale(size, k)
            number, item = self.sequences.bags[k], np.repeat(np.arange(len(size)), size)
            grads[f"bag{k}"] = np.stack([np.bincount(number, each[item, d], BUCKETS) for d in range(WIDTH)], axis=1)
        return grads


def train(sequences: Sequences, labels: np.ndarray, passes: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights fitted to labelled sequences by Adam steps."""
    weights, rng = fresh_weights(seed), np.random.default_rng(seed)
    means = {k: np.zeros_like(w) for k, w in weights.items()}
    squares = {k: np.zeros_like(w) for k, w in weights.items()}
    first_item = np.cumsum(sequences.lengths) - sequences.lengths
    step = 0
    for turn in range(passes):
        # Sequences of similar lengths go together.
        order = np.argsort(sequences.lengths + rng.uniform(0, 5, len(sequences.lengths)))
        starts = np.arange(0, len(order), batch)
        for start in rng.permutation(starts):
            chosen = order[start : start + batch]
            grads = Batch(sequences.take(chosen), weights).gradients(labels[spread(first_item[chosen], sequences.lengths[chosen])])
            step += 1
            for k, grad in grads.items():
                means[k] = 0.9 * means[k] + 0.1 * grad
                squares[k] = 0.99 * squares[k] + 0.01 * grad * grad
                change = means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-7)
                # The second bag learns slowly, so that it only explains what the first one cannot.
                slower = 0.2 if k == "bag1" else 1.0
                weights[k] = (weights[k] - slower * rate * (1 - turn / passes) * change).astype(np.float32)
    return weights


def label(sequences: Sequences, weights: dict[str, np.ndarray], cells: int = 8192) -> np.ndarray:
    """How likely each item is wanted. Sequences of similar lengths are read together, up to about so many items."""
    chances = np.zeros(int(sequences.lengths.sum()), np.float32)
    first_item = np.cumsum(sequences.lengths) - sequences.lengths
    order = np.argsort(sequences.lengths, kind="stable")
    order = order[sequences.lengths[order] > 0]
    while len(order):
        fit = sequences.lengths[order] * np.arange(1, len(order) + 1) <= cells
        chosen, order = np.split(order, [max(1, int(fit.sum()))])
        chances[spread(first_item[chosen], sequences.lengths[chosen])] = Batch(sequences.take(chosen), weights).chances()
    return chances
