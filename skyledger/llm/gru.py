"""A small recurrent language model in numpy.

The next token's probability is that of its class times that of the token in its
class. Frequent words are spread over ``heads`` classes of ``per`` words each;
all other words belong to one of ``tails`` classes, inside which the caller knows
the probabilities.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

WINDOW = 32  # steps of truncated backpropagation
LANES = 256
END = 0  # the id of the token that ends a document, and stands before the first one


@dataclass(frozen=True)
class Shape:
    hidden: int = 16
    heads: int = 16
    per: int = 64
    tails: int = 48

    @property
    def words(self) -> int:
        return self.heads * self.per

    def parts(self) -> dict[str, tuple[int, ...]]:
        h, classes = self.hidden, self.heads + self.tails
        return {"inputs": (self.words + self.tails, 3 * h), "recurrent": (h, 3 * h), "recurrent_bias": (3 * h,),
                "class_weights": (h, classes), "class_bias": (classes,),
                "word_weights": (self.heads, self.per, h), "word_bias": (self.heads, self.per)}


class Lanes:
    """Documents laid end to end in lanes of similar length, read side by side.

    ``tokens`` holds each document's ids, the end token last. An id below
    ``Shape.words`` is a word (of class ``id % heads``), others are tail classes.
    """

    def __init__(self, documents: list[np.ndarray], lanes: int = LANES):
        order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
        filled = [(0, lane, []) for lane in range(min(lanes, len(documents)))]
        for i in order:
            held, lane, mine = filled[0]
            mine.append(i)
            heapq.heapreplace(filled, (held + len(documents[i]), lane, mine))
        filled.sort(key=lambda x: (-x[0], x[1]))
        self.order = [i for _, _, mine in filled for i in mine]
        self.tokens = np.concatenate([documents[i] for i in self.order])
        lengths = np.array([len(documents[i]) for i in self.order])
        self.begins = np.cumsum(lengths) - lengths
        self.opens = np.zeros(len(self.tokens), bool)
        self.opens[self.begins] = True
        self.length = np.array([held for held, _, _ in filled])
        self.start = np.cumsum(self.length) - self.length

    def windows(self):
        """Positions of each window, steps by lanes, and which of them hold a token."""
        for at in range(0, int(self.length[0]), WINDOW):
            live = int(np.count_nonzero(self.length > at))
            steps = at + np.arange(min(WINDOW, int(self.length[0]) - at))[:, None]
            inside = steps < self.length[:live]
            yield self.start[:live] + np.minimum(steps, self.length[:live] - 1), inside


class Model:
    def __init__(self, shape: Shape, values: np.ndarray | None = None):
        self.shape = shape
        sizes = {k: int(np.prod(s)) for k, s in shape.parts().items()}
        self.size = sum(sizes.values())
        # The weights, then the running sums of squared gradients.
        self.values = np.zeros(2 * self.size, np.float32) if values is None else values.copy()
        self.held: dict[str, np.ndarray] = {}
        self.at, self.sums, place = {}, {}, 0
        for name, part in shape.parts().items():
            self.at[name] = self.values[place:place + sizes[name]].reshape(part)
            self.sums[name] = self.values[self.size + place:self.size + place + sizes[name]].reshape(part)
            place += sizes[name]

    @classmethod
    def start(cls, shape: Shape, word_counts: np.ndarray, tail_counts: np.ndarray) -> Model:
        """A model that begins with the corpus frequencies of words and of tail classes."""
        model, rng = cls(shape), np.random.default_rng(1)
        for name in ("inputs", "recurrent", "class_weights", "word_weights"):
            model.at[name][...] = rng.normal(0, 0.1, model.at[name].shape)
        counts = word_counts.reshape(shape.per, shape.heads).T + 0.1
        classes = np.concatenate((counts.sum(1), tail_counts + 1))
        model.at["class_bias"][...] = np.log(classes / classes.sum())
        model.at["word_bias"][...] = np.log(counts / counts.sum(1, keepdims=True))
        model.values[model.size:] = 1e-4
        return model

    def _scratch(self, name: str, *shape: int) -> np.ndarray:
        """An array to overwrite; new memory for each window would cost more than the sums in it."""
        size = int(np.prod(shape))
        if len(self.held.get(name, ())) < size:
            self.held[name] = np.empty(size, np.float32)
        return self.held[name][:size].reshape(shape)

    def _odds(self, name: str, states: np.ndarray, weights: np.ndarray, bias: np.ndarray, picked: np.ndarray):
        """Softmax of one layer without its division: odds, their sums, and the picked log odds."""
        odds = np.matmul(states, weights, out=self._scratch(name, len(states), weights.shape[1]))
        odds += bias
        odds -= odds.max(1, keepdims=True)
        chosen = odds[np.arange(len(odds)), picked]
        np.exp(odds, out=odds)
        return odds, odds.sum(1), chosen

    def _run(self, inputs: np.ndarray, keep: np.ndarray, state: np.ndarray):
        """States after every step, and what the way back needs."""
        h, u, bias = self.shape.hidden, self.at["recurrent"], self.at["recurrent_bias"]
        given = np.take(self.at["inputs"], inputs, axis=0, mode="clip", out=self._scratch("given", *inputs.shape, 3 * h))
        out, cache = self._scratch("states", *inputs.shape, h), []
        for t in range(len(inputs)):
            state = state * keep[t]
            g = state @ u + bias
            gates = np.tanh((given[t, :, :2 * h] + g[:, :2 * h]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            z, r = gates[:, :h], gates[:, h:]
            new = np.tanh(given[t, :, 2 * h:] + r * g[:, 2 * h:])
            cache.append((state, z, r, new, g[:, 2 * h:]))
            state = new + z * (state - new)
            out[t] = state
        return out, cache

    def _outputs(self, states: np.ndarray, targets: np.ndarray, learn: bool):
        """Natural log probabilities of the targets; with ``learn``, gradients too."""
        s, p = self.shape, self.at
        group = np.where(targets < s.words, targets % s.heads, targets - s.words + s.heads)
        rows = np.arange(len(targets))
        odds, total, chosen = self._odds("classes", states, p["class_weights"], p["class_bias"], group)
        score = chosen - np.log(total)
        grads, back = {}, None
        if learn:
            odds /= total[:, None]
            odds[rows, group] -= 1
            grads = {"class_weights": states.T @ odds, "class_bias": odds.sum(0),
                     "word_weights": np.zeros_like(p["word_weights"]), "word_bias": np.zeros_like(p["word_bias"])}
            back = odds @ p["class_weights"].T
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(s.heads + 1))
        for k in range(s.heads):
            mine = order[edges[k]:edges[k + 1]]
            if not len(mine):
                continue
            held, word, rows = states[mine], targets[mine] // s.heads, np.arange(len(mine))
            odds, total, chosen = self._odds("words", held, p["word_weights"][k].T, p["word_bias"][k], word)
            score[mine] += chosen - np.log(total)
            if learn:
                odds /= total[:, None]
                odds[rows, word] -= 1
                grads["word_weights"][k], grads["word_bias"][k] = odds.T @ held, odds.sum(0)
                back[mine] += odds @ p["word_weights"][k]
        return score, grads, back

    def _step(self, name: str, grad: np.ndarray, rate: float, rows=slice(None)) -> None:
        sums = self.sums[name][rows] + grad * grad
        self.sums[name][rows] = sums
        self.at[name][rows] -= np.float32(rate) * grad / np.sqrt(sums)

    def _back(self, cache, keep, back, inputs, rate: float) -> None:
        h, u = self.shape.hidden, self.at["recurrent"]
        given = self._scratch("to inputs", *inputs.shape, 3 * h)
        into = self._scratch("to states", *inputs.shape, 3 * h)
        later = np.zeros_like(cache[0][0])
        for t in reversed(range(len(cache))):
            state, z, r, new, mixed = cache[t]
            d = back[t] + later
            dn = d * (1 - z) * (1 - new * new)
            given[t, :, :h] = into[t, :, :h] = d * (state - new) * z * (1 - z)
            given[t, :, h:2 * h] = into[t, :, h:2 * h] = dn * mixed * r * (1 - r)
            given[t, :, 2 * h:] = dn
            into[t, :, 2 * h:] = dn * r
            later = (d * z + into[t] @ u.T) * keep[t]
        flat = into.reshape(-1, 3 * h)
        states = np.concatenate([c[0] for c in cache])
        self._step("recurrent", states.T @ flat, rate)
        self._step("recurrent_bias", flat.sum(0), rate)
        ids = inputs.ravel()
        order = np.argsort(ids, kind="stable")
        found, first = np.unique(ids[order], return_index=True)
        self._step("inputs", np.add.reduceat(given.reshape(-1, 3 * h)[order], first), rate, found)

    def read(self, documents: list[np.ndarray], rate: float | None = None) -> np.ndarray:
        """Each document's log10 probability, tail words up to their class.

        Every token is read, in windows, with the state carried from one window to
        the next. With a learning ``rate`` the model learns from each window.
        """
        if not documents:
            return np.zeros(0)
        # Small inputs are read in fewer lanes, hence in more windows, to learn from each.
        held = sum(map(len, documents)) // (128 * WINDOW)
        lanes = Lanes(documents, LANES if rate is None else min(LANES, max(8, held)))
        scores = np.zeros(len(lanes.tokens))
        state = np.zeros((len(lanes.length), self.shape.hidden), np.float32)
        for places, inside in lanes.windows():
            opens = lanes.opens[places]
            inputs = np.where(opens, END, lanes.tokens[np.maximum(places - 1, 0)])
            keep = (~opens)[:, :, None].astype(np.float32)
            states, cache = self._run(inputs, keep, state[:inputs.shape[1]])
            state = states[-1].copy()
            flat = inside.ravel()
            at = places.ravel()[flat]
            score, grads, back = self._outputs(states.reshape(-1, self.shape.hidden)[flat], lanes.tokens[at],
                                               rate is not None)
            scores[at] = score
            if rate is not None:
                scale = np.float32(1 / len(at))
                full = np.zeros((len(flat), self.shape.hidden), np.float32)
                full[flat] = back * scale
                self._back(cache, keep, full.reshape(states.shape), inputs, rate)
                for name, grad in grads.items():
                    self._step(name, grad * scale, rate)
        out = np.empty(len(documents))
        out[lanes.order] = np.add.reduceat(scores, lanes.begins) / np.log(10)
        return out
