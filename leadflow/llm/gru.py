"""A small gated recurrent language model in numpy, with a class-factored softmax and truncated backpropagation.

Words are numbered by falling frequency and cut into classes of neighbours. A
word's probability is that of its class times its own within the class, so one
prediction costs two short softmaxes. Texts are read in windows; the state is carried from
window to window, and gradients stop at a window's start. Training reads many texts side by
side, each place going on with the next text where one ends, so windows stay full.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np

HIDDEN = 16
WINDOW = 48
#: Word 0 stands for every word outside the vocabulary, word 1 for the end of a text, which also precedes its first word.
RARE, END = 0, 1


def use_one_thread() -> None:
    """Keep numpy's matrix products in the calling thread. Those of this model are too small to gain from more, which
    would only take the cores of other tasks. Where numpy brings no OpenBLAS of its own, nothing changes."""
    for library in Path(np.__file__).parents[1].glob("numpy.libs/libscipy_openblas64_*"):
        ctypes.CDLL(str(library)).scipy_openblas_set_num_threads64_(1)


def class_edges(counts: np.ndarray, classes: int = 32) -> np.ndarray:
    """First word of each class, plus the total: word 0 alone, then shares of about equal summed square roots of the counts."""
    mass = np.cumsum(np.sqrt(counts[1:] + 1.0))
    inner = np.searchsorted(mass, mass[-1] * np.arange(1, classes) / classes) + 1
    return np.unique(np.concatenate([[0, 1], inner, [len(counts)]]))


def initial_weights(counts: np.ndarray, edges: np.ndarray, seed: int = 1) -> dict[str, np.ndarray]:
    """Small random weights, and biases that make the untrained model predict word frequencies."""
    random, words, classes = np.random.default_rng(seed), len(counts), len(edges) - 1
    mass = np.add.reduceat(counts + 0.5, edges[:-1])
    weights = {
        "inputs": random.normal(0, 0.1, (words, 3 * HIDDEN)), "hidden": random.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
        "classes": np.zeros((HIDDEN, classes)), "class_bias": np.log(mass / mass.sum()),
        "words": np.zeros((HIDDEN, words)), "word_bias": np.log((counts + 0.5) / np.repeat(mass, np.diff(edges))),
    }
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


#: Bound of the output weights. States lie within -1 and 1, so no prediction overflows.
MAX_OUTPUT_WEIGHT = 3.0


def _softmax(x: np.ndarray, at: np.ndarray, gradient: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of one column per row and, on request, the loss's gradient for x."""
    rows, wanted = np.arange(len(x)), x[np.arange(len(x)), at]
    raised = np.exp(x, out=x)
    total = raised.sum(1)
    if gradient:
        raised /= total[:, None]
        raised[rows, at] -= 1
    return wanted - np.log(total), raised if gradient else None


class Model:
    def __init__(self, weights: dict[str, np.ndarray], edges: np.ndarray):
        self.weights, self.edges = weights, edges
        self.class_of = np.repeat(np.arange(len(edges) - 1, dtype=np.int16), np.diff(edges))

    def read(self, state: np.ndarray, words: np.ndarray, steps: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States after each column of words, and the last one. `steps` gathers what backpropagation needs.

        Inside, texts are the last axis, so that each gate is one block of memory.
        """
        hidden, goes_on = np.ascontiguousarray(self.weights["hidden"].T), (words.T != END).astype(np.float32)
        gates = np.ascontiguousarray(self.weights["inputs"][words.T].transpose(0, 2, 1))
        states, past, inner = np.empty((len(gates), HIDDEN, len(words)), np.float32), [], []
        state = state.T
        for t, (reset_keep, new) in enumerate(zip(gates[:, :2 * HIDDEN], gates[:, 2 * HIDDEN:])):
            before = state * goes_on[t]  # a text begins without a past
            own = hidden @ before
            reset_keep += own[:2 * HIDDEN]
            _sigmoid(reset_keep)
            new += reset_keep[:HIDDEN] * own[2 * HIDDEN:]
            np.tanh(new, out=new)
            if steps is not None:
                past.append(before)
                inner.append(own[2 * HIDDEN:])
            state = np.subtract(before, new, out=states[t])
            state *= reset_keep[HIDDEN:]
            state += new
        if steps is not None:
            steps.extend((np.stack(past), gates, np.stack(inner)))
        return states.transpose(0, 2, 1), state.T

    def log_likelihood(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target given its state. With `gradients`, adds the output
        weights' gradients of the summed loss and also returns the states'."""
        w, wanted, learning = self.weights, self.class_of[targets], gradients is not None
        order = np.argsort(wanted, kind="stable")
        states, targets, wanted = states[order], targets[order], wanted[order]
        cuts = np.searchsorted(wanted, np.arange(len(self.edges)))
        result, error = _softmax(states @ w["classes"] + w["class_bias"], wanted, learning)
        if learning:
            gradients["classes"] += states.T @ error
            gradients["class_bias"] += error.sum(0)
            back = error @ w["classes"].T
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.edges) > 1)):
            rows, span = slice(cuts[k], cuts[k + 1]), slice(self.edges[k], self.edges[k + 1])
            inside, error = _softmax(states[rows] @ w["words"][:, span] + w["word_bias"][span], targets[rows] - span.start, learning)
            result[rows] += inside
            if learning:
                gradients["words"][:, span] += states[rows].T @ error
                gradients["word_bias"][span] += error.sum(0)
                back[rows] += error @ w["words"][:, span].T
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return result[place], back[place] if learning else None

    def backward(self, steps: list, words: np.ndarray, above: np.ndarray, gradients: dict) -> None:
        """Add the recurrent weights' gradients, given those of the states after each step."""
        past, gates, inner = steps
        reset, keep, new = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        hidden, goes_on = self.weights["hidden"], (words.T != END).astype(np.float32)
        # How far each gate's sum moves the state; times the state's gradient, this is the sum's.
        to_new = (1 - keep) * (1 - new * new)
        to_own = np.stack([to_new * inner * reset * (1 - reset), (past - new) * keep * (1 - keep), to_new * reset], 1)
        reached = np.ascontiguousarray(above.transpose(0, 2, 1))
        carried = np.zeros_like(reached[0])
        for t in range(len(reached) - 1, -1, -1):
            reached[t] += carried
            to_own[t] *= reached[t]
            carried = hidden @ to_own[t].reshape(3 * HIDDEN, -1)
            carried += reached[t] * keep[t]
            carried *= goes_on[t]
        to_own = to_own.reshape(gates.shape)
        gradients["hidden"] += np.matmul(past, to_own.transpose(0, 2, 1)).sum(0)
        to_own[:, 2 * HIDDEN:] = to_new * reached
        read = words.T.ravel()
        order = np.argsort(read, kind="stable")
        used, begin = np.unique(read[order], return_index=True)
        gradients["inputs"][used] += np.add.reduceat(to_own.transpose(0, 2, 1).reshape(-1, 3 * HIDDEN)[order], begin)


def _windows(texts: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Windows over texts ordered by falling length: how many texts reach the window, their words, the words before those, and which are real."""
    lengths = np.array([len(t) for t in texts])
    for start in range(0, int(lengths[0]) if len(texts) else 0, WINDOW):
        live = int(np.searchsorted(-lengths, -start))
        words = np.zeros((live, min(WINDOW, int(lengths[0]) - start) + 1), np.int64)
        real = np.arange(start, start + words.shape[1] - 1) < lengths[:live, None]
        words[:, 0] = [t[start - 1] if start else END for t in texts[:live]]
        words[:, 1:][real] = np.concatenate([t[start:start + WINDOW] for t in texts[:live]])
        yield live, words[:, 1:], words[:, :-1], real


def score(model: Model, texts: list[np.ndarray], together: int = 384) -> np.ndarray:
    """Natural log-probability of each whole text, given as word numbers. Texts of similar length are read together,
    few enough for a window's arrays to stay in the processor's cache."""
    order, result = np.argsort([-len(t) for t in texts], kind="stable"), np.zeros(len(texts))
    for group in np.split(order, range(together, len(order), together)):
        state = np.zeros((len(group), HIDDEN), np.float32)
        for live, words, before, real in _windows([texts[k] for k in group]):
            states, state = model.read(state[:live], before)
            logs, _ = model.log_likelihood(states.transpose(1, 0, 2)[real], words[real])
            result[group[:live]] += np.bincount(np.nonzero(real)[0], logs, minlength=live)
    return result


def full_windows(texts: Iterable[np.ndarray], places: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Windows over any number of texts, `places` of them at a time: which places of the window before go on, their
    words, the words before those, and which are real. Only after the last text has begun are windows not full."""
    waiting, rest = iter(texts), [np.array([END])] * places
    while True:
        for k in range(len(rest)):
            while len(rest[k]) <= WINDOW and (text := next(waiting, None)) is not None:
                rest[k] = np.concatenate([rest[k], text])
        lengths = np.array([min(len(words), WINDOW + 1) for words in rest])
        live = np.flatnonzero(lengths > 1)
        if not len(live):
            return
        cut = np.arange(lengths.max()) < lengths[live, None]
        words = np.zeros(cut.shape, np.int64)
        words[cut] = np.concatenate([rest[k][:WINDOW + 1] for k in live])
        yield live, words[:, 1:], words[:, :-1], cut[:, 1:]
        rest = [rest[k][WINDOW:] for k in live]


class Trainer:
    """Adam over windows of many texts at once. Every window is learned from; only weights that a window uses are changed."""

    def __init__(self, model: Model, rate: float = 0.01, places: int = 160):
        self.model, self.rate, self.places, self.learned = model, rate, places, 0
        self.mean = {k: np.zeros_like(w) for k, w in model.weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in model.weights.items()}

    def learn(self, texts: Iterable[np.ndarray]) -> None:
        """Learn from texts in the order given, each once."""
        state = np.zeros((self.places, HIDDEN), np.float32)
        gradients = {k: np.zeros_like(w) for k, w in self.model.weights.items()}
        for live, words, before, real in full_windows(texts, self.places):
            steps: list = []
            states, state = self.model.read(state[live], before, steps)
            flat = states.transpose(1, 0, 2)
            _, back = self.model.log_likelihood(flat[real], words[real], gradients)
            above = np.zeros_like(flat)
            above[real] = back
            self.model.backward(steps, before, above.transpose(1, 0, 2), gradients)
            self._update(gradients, np.unique(before), int(real.sum()))

    def _update(self, gradients: dict[str, np.ndarray], read: np.ndarray, n: int) -> None:
        """Change the weights by the gradients of n predictions, and set these back to zero."""
        self.learned += n
        for name, w in self.model.weights.items():
            rows = read if name == "inputs" else slice(None)
            gradient = gradients[name][rows] / n
            mean = self.mean[name][rows] * 0.9 + 0.1 * gradient
            square = self.square[name][rows] * 0.99 + 0.01 * gradient * gradient
            self.mean[name][rows], self.square[name][rows], gradients[name][rows] = mean, square, 0
            changed = w[rows] - self.rate * mean / (np.sqrt(square) + 1e-6)
            w[rows] = np.clip(changed, -MAX_OUTPUT_WEIGHT, MAX_OUTPUT_WEIGHT) if name in ("words", "classes") else changed
