"""A character tagger: bidirectional LSTM with a CRF over its tags, in numpy.

It is small on purpose: it is trained on the driver in seconds from a bounded
sample, and its weights (some 20,000 numbers) are sent to the tasks.
"""

from __future__ import annotations

import numpy as np

#: Input classes: ASCII characters, and one for all others.
CLASSES = 129


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Tags of windows of character classes, each of the same length."""

    def __init__(self, n_tags: int, hidden: int = 16, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *size, scale: rng.normal(0, scale, size).astype(np.float32)
        self.hidden = hidden
        self.p = {"out": draw(2 * hidden, n_tags, scale=0.2), "bias": np.zeros(n_tags, np.float32), "step": np.zeros((n_tags, n_tags), np.float32)}
        for side in "lr":
            self.p[f"{side}in"] = draw(CLASSES, 4 * hidden, scale=0.3)
            self.p[f"{side}in"][:, hidden : 2 * hidden] += 1  # remember at first
            self.p[f"{side}own"] = draw(hidden, 4 * hidden, scale=0.2)

    def _run(self, side: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (time, window, unit), and what the way back needs."""
        n, own, inputs = self.hidden, self.p[f"{side}own"], self.p[f"{side}in"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.empty((*x.shape, n), np.float32), []
        for t in range(len(x)):
            gates = inputs[x[t]] + h @ own
            ifo, g = _sigmoid(gates[:, : 3 * n]), np.tanh(gates[:, 3 * n :])
            i, f, o = ifo[:, :n], ifo[:, n : 2 * n], ifo[:, 2 * n :]
            before, last = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = states[t] = o * squashed
            kept.append((i, f, o, g, before, squashed, last))
        return states, kept

    def _back(self, side: str, x: np.ndarray, kept: list, error: np.ndarray, grads: dict) -> None:
        own = self.p[f"{side}own"]
        g_gates, g_own = np.empty((*x.shape, own.shape[1]), np.float32), np.zeros_like(own)
        dh = dc = np.zeros_like(error[0])
        for t in range(len(x) - 1, -1, -1):
            i, f, o, g, before, squashed, last = kept[t]
            dh = dh + error[t]
            dc = dc + dh * o * (1 - squashed**2)
            d = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], 1)
            g_own += last.T @ d
            g_gates[t] = d
            dh, dc = d @ own.T, dc * f
        chosen = (x.ravel() == np.arange(CLASSES)[:, None]).astype(np.float32)
        grads[f"{side}in"], grads[f"{side}own"] = chosen @ g_gates.reshape(-1, own.shape[1]), g_own

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores (window, time, tag) before transitions."""
        x = windows.T
        both = np.concatenate([self._run("l", x)[0], self._run("r", x[::-1])[0][::-1]], 2)
        return (both @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def _gradients(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tags."""
        x, y, step = windows.T, tags.T, self.p["step"]
        (left, kept_l), (right, kept_r) = self._run("l", x), self._run("r", x[::-1])
        both = np.concatenate([left, right[::-1]], 2)
        e = both @ self.p["out"] + self.p["bias"]
        length, n = y.shape
        ahead, behind = np.empty_like(e), np.zeros_like(e)
        ahead[0] = e[0]
        for t in range(1, length):
            ahead[t] = e[t] + _log_sum(ahead[t - 1][:, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            behind[t] = _log_sum(step + (e[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        error = np.exp(ahead + behind - total[:, None])
        error[np.arange(length)[:, None], np.arange(n), y] -= 1
        error /= n
        pair = ahead[:-1][:, :, :, None] + step + (e[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        g_step = np.exp(pair).sum((0, 1))
        np.subtract.at(g_step, (y[:-1].ravel(), y[1:].ravel()), 1)
        grads = {"step": g_step / n, "bias": error.sum((0, 1)), "out": np.tensordot(both, error, ([0, 1], [0, 1]))}
        back = error @ self.p["out"].T
        self._back("l", x, kept_l, back[:, :, : self.hidden], grads)
        self._back("r", x[::-1], kept_r, back[::-1, :, self.hidden :], grads)
        return grads

    def fit(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 6, batch: int = 256, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Train by Adam on windows and tags of the same shape."""
        rng, turn = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        power = {k: np.zeros_like(v) for k, v in self.p.items()}
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                turn += 1
                for k, g in self._gradients(windows[order[at : at + batch]], tags[order[at : at + batch]]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    power[k] = 0.99 * power[k] + 0.01 * g * g
                    self.p[k] = self.p[k] - (rate * mean[k] / (1 - 0.9**turn) / (np.sqrt(power[k] / (1 - 0.99**turn)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Likeliest tags (sequence, time) for scores (sequence, time, tag)."""
        n, length, n_tags = scores.shape
        best, came = scores[:, 0], np.empty((length, n, n_tags), np.int8)
        for t in range(1, length):
            ways = best[:, :, None] + self.p["step"]
            came[t] = ways.argmax(1)
            best = ways.max(1) + scores[:, t]
        tags = np.empty((n, length), np.int8)
        tags[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = came[t][np.arange(n), tags[:, t]]
        return tags
