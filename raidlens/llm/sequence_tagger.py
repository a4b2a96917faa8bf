"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Windows of equal length go through the network side by side. ``fit`` learns from labelled windows; ``decode``
gives the best tag sequence of each window.
"""

from __future__ import annotations

import numpy as np

#: Score of a transition that cannot occur.
NEVER = -1e4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


class Tagger:
    """Scores every tag at every character of a window and every step from one tag to the next.

    ``allowed`` tells which tag may follow which. Characters come as class numbers below ``classes``.
    """

    def __init__(self, classes: int, allowed: np.ndarray, hidden: int = 16, seed: int = 1):
        rng, tags = np.random.default_rng(seed), len(allowed)
        self.allowed, self.hidden = allowed, hidden
        self.weights = {"out": rng.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags), "steps": np.zeros((tags, tags))}
        for way in "fb":
            start = rng.normal(0, 0.3, (classes, 4 * hidden))
            start[:, hidden : 2 * hidden] += 1  # remember at first
            self.weights |= {f"in_{way}": start, f"again_{way}": rng.normal(0, 0.2, (hidden, 4 * hidden))}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    # -- network ------------------------------------------------------------

    def _read(self, way: str, x: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each character of x (time, window), read in the given order."""
        h = self.hidden
        inputs, again = self.weights[f"in_{way}"], self.weights[f"again_{way}"]
        state = cell = np.zeros((x.shape[1], h), np.float32)
        states = np.empty((*x.shape, h), np.float32)
        for t in range(len(x)):
            z = inputs[x[t]] + state @ again
            gates = _sigmoid(z[:, : 3 * h])
            new = np.tanh(z[:, 3 * h :])
            before, cell = cell, gates[:, h : 2 * h] * cell + gates[:, :h] * new
            out = np.tanh(cell)
            if kept is not None:
                kept.append((gates, new, before, out, state))
            states[t] = state = gates[:, 2 * h :] * out
        return states

    def _learn(self, way: str, x: np.ndarray, kept: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights from those of its states."""
        h, again = self.hidden, self.weights[f"again_{way}"]
        d_in, d_again = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(again)
        d_state = d_cell = np.zeros((x.shape[1], h), np.float32)
        for t in range(len(x) - 1, -1, -1):
            gates, new, before, out, state = kept[t]
            i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            d_state = d_state + wanted[t]
            d_cell = d_cell + d_state * o * (1 - out * out)
            dz = np.concatenate([d_cell * new, d_cell * before, d_state * out], axis=1) * gates * (1 - gates)
            dz = np.concatenate([dz, d_cell * i * (1 - new * new)], axis=1)
            d_again += state.T @ dz
            np.add.at(d_in, x[t], dz)
            d_state, d_cell = dz @ again.T, d_cell * f
        return {f"in_{way}": d_in, f"again_{way}": d_again}

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Tag scores (time, window, tag) of windows x (time, window)."""
        both = np.concatenate([self._read("f", x), self._read("b", x[::-1])[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def _steps(self) -> np.ndarray:
        return np.where(self.allowed, self.weights["steps"], np.float32(NEVER))

    # -- training -----------------------------------------------------------

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags (time, window), and its gradients."""
        kept = {"f": [], "b": []}
        both = np.concatenate([self._read("f", x, kept["f"]), self._read("b", x[::-1], kept["b"])[::-1]], axis=2)
        score, steps = both @ self.weights["out"] + self.weights["bias"], self._steps()
        n, windows = len(x), np.arange(x.shape[1])

        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, n):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + steps, 1) + score[t]
        for t in range(n - 2, -1, -1):
            back[t] = _log_sum(steps + (score[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        said = sum(score[t, windows, tags[t]] for t in range(n)) + sum(steps[tags[t - 1], tags[t]] for t in range(1, n))

        d_score = np.exp(ahead + back - total[:, None])
        d_steps = np.zeros_like(steps)
        for t in range(1, n):
            pair = ahead[t - 1][:, :, None] + steps + (score[t] + back[t])[:, None, :] - total[:, None, None]
            d_steps += np.exp(pair).sum(axis=0)
            np.add.at(d_steps, (tags[t - 1], tags[t]), -1)
        np.put_along_axis(d_score, tags[..., None], np.take_along_axis(d_score, tags[..., None], 2) - 1, 2)
        d_score /= len(windows)
        d_both = d_score @ self.weights["out"].T
        found = {"out": np.einsum("twh,twk->hk", both, d_score), "bias": d_score.sum(axis=(0, 1)),
                 "steps": np.where(self.allowed, d_steps, 0) / len(windows)}
        found |= self._learn("f", x, kept["f"], d_both[:, :, : self.hidden])
        found |= self._learn("b", x[::-1], kept["b"], d_both[::-1, :, self.hidden :])
        return float((total - said).mean()), found

    def fit(self, x: np.ndarray, tags: np.ndarray, rounds: int = 300, batch: int = 96, rate: float = 0.02,
            seed: int = 2) -> float:
        """Learn from windows (window, time) and their tags with Adam; returns the last loss."""
        rng, loss = np.random.default_rng(seed), 0.0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            rows = rng.integers(0, len(x), batch)
            loss, found = self.gradients(x[rows].T, tags[rows].T)
            size = np.sqrt(sum(float((g * g).sum()) for g in found.values()))
            for k, g in found.items():
                g = g * min(1.0, 5 / (size + 1e-9))
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                change = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= np.float32(rate * (1 - step / (rounds + 1))) * change.astype(np.float32)
        return loss

    # -- decoding -----------------------------------------------------------

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tags (window, time) of windows x (window, time)."""
        score, steps = self.scores(x.T), self._steps()
        best, came = score[0], np.empty(score.shape, np.int8)
        for t in range(1, len(score)):
            ways = best[:, :, None] + steps
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + score[t]
        tags = np.empty(x.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(len(score) - 1, 0, -1):
            tags[:, t - 1] = came[t, np.arange(len(x)), tags[:, t]]
        return tags
