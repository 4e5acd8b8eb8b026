"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

It labels every character of fixed-length windows as outside, or as the first or a
further character of a span of some kind. Windows are arrays of character codes;
``code`` maps a character to its code.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

CODES = 130


def codes(text: str) -> np.ndarray:
    """ASCII characters as themselves, other letters as one code and the rest as another."""
    return np.array([ord(c) if ord(c) < 128 else 128 + c.isalpha() for c in text], np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Weights by name; ``hidden`` units per direction and two labels per kind besides outside."""

    def __init__(self, kinds: Sequence[str], hidden: int = 16, seed: int = 1):
        random = np.random.default_rng(seed)
        self.kinds, self.hidden, labels = tuple(kinds), hidden, 2 * len(kinds) + 1
        self.weights = {"out": random.normal(0, 0.2, (2 * hidden, labels)), "out_bias": np.zeros(labels), "moves": np.zeros((labels, labels))}
        for way in "fb":
            self.weights[f"in_{way}"] = random.normal(0, 0.2, (CODES, 4 * hidden))
            self.weights[f"in_{way}"][:, hidden : 2 * hidden] += 1
            self.weights[f"state_{way}"] = random.normal(0, 0.2, (hidden, 4 * hidden))

    def _run(self, windows: np.ndarray, way: str) -> list[tuple]:
        """One direction; each step is (state before, cell before, gates, new state, tanh of the cell)."""
        h, steps = self.hidden, []
        state = cell = np.zeros((len(windows), h))
        inputs = self.weights[f"in_{way}"][windows]
        for t in range(windows.shape[1]):
            sums = inputs[:, t] + state @ self.weights[f"state_{way}"]
            gates = _sigmoid(sums[:, : 3 * h])
            new = np.tanh(sums[:, 3 * h :])
            after = gates[:, h : 2 * h] * cell + gates[:, :h] * new
            bent = np.tanh(after)
            steps.append((state, cell, gates, new, bent))
            state, cell = gates[:, 2 * h :] * bent, after
        steps.append((state, cell))
        return steps

    def _emissions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        runs = {"f": self._run(windows, "f"), "b": self._run(windows[:, ::-1], "b")}
        states = {way: np.stack([step[0] for step in run[1:]], axis=1) for way, run in runs.items()}
        both = np.concatenate([states["f"], states["b"][:, ::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["out_bias"], both, runs

    def _chances(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per window: log of the total, chance of each label at each place, and of each move."""
        moves, n = self.weights["moves"], scores.shape[1]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, n):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in reversed(range(n - 1)):
            behind[:, t] = _log_sum(moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        labels = np.exp(ahead + behind - total[:, None, None])
        following = scores[:, 1:] + behind[:, 1:]
        pairs = np.exp(ahead[:, :-1, :, None] + moves + following[:, :, None, :] - total[:, None, None, None]).sum((0, 1))
        return total, labels, pairs, ahead

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the labels, and its slope for every weight."""
        scores, both, runs = self._emissions(windows)
        total, chances, pairs, _ = self._chances(scores)
        size, moves = len(windows), self.weights["moves"]
        own = np.take_along_axis(scores, labels[:, :, None], 2).sum((1, 2)) + moves[labels[:, :-1], labels[:, 1:]].sum(1)
        slope = chances.copy()
        np.put_along_axis(slope, labels[:, :, None], np.take_along_axis(slope, labels[:, :, None], 2) - 1, 2)
        slope /= size
        found = {"moves": pairs / size, "out": np.tensordot(both, slope, ([0, 1], [0, 1])), "out_bias": slope.sum((0, 1))}
        np.add.at(found["moves"], (labels[:, :-1], labels[:, 1:]), -1 / size)
        back = slope @ self.weights["out"].T
        h = self.hidden
        for way, part, seen in (("f", back[:, :, :h], windows), ("b", back[:, ::-1, h:], windows[:, ::-1])):
            into, across = np.zeros_like(self.weights[f"in_{way}"]), np.zeros((h, 4 * h))
            state_slope = cell_slope = np.zeros((size, h))
            for t in reversed(range(windows.shape[1])):
                state, cell, gates, new, bent = runs[way][t]
                let_in, keep, show = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
                state_slope = state_slope + part[:, t]
                cell_slope = cell_slope + state_slope * show * (1 - bent**2)
                sums = np.concatenate([
                    cell_slope * new * let_in * (1 - let_in), cell_slope * cell * keep * (1 - keep),
                    state_slope * bent * show * (1 - show), cell_slope * let_in * (1 - new**2),
                ], axis=1)
                np.add.at(into, seen[:, t], sums)
                across += state.T @ sums
                state_slope, cell_slope = sums @ self.weights[f"state_{way}"].T, cell_slope * keep
            found[f"in_{way}"], found[f"state_{way}"] = into, across
        return float((total - own).mean()), found

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 250, batch: int = 40, rate: float = 0.02, seed: int = 2) -> None:
        """Adam with a falling rate; slopes are clipped."""
        random = np.random.default_rng(seed)
        means = {name: np.zeros_like(w) for name, w in self.weights.items()}
        squares = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            _, slopes = self.gradients(windows[chosen], labels[chosen])
            size = np.sqrt(sum((slope**2).sum() for slope in slopes.values()))
            for name, slope in slopes.items():
                slope = slope * min(1.0, 5 / size)
                means[name] += 0.1 * (slope - means[name])
                squares[name] += 0.01 * (slope**2 - squares[name])
                now = rate * (1 - step / (steps + 1))
                self.weights[name] -= now * means[name] / (1 - 0.9**step) / (np.sqrt(squares[name] / (1 - 0.99**step)) + 1e-8)

    def spans(self, windows: np.ndarray) -> list[list[tuple[str, int, int, float]]]:
        """The best labelling of each window as (kind, start, end, confidence)."""
        scores, _, _ = self._emissions(windows)
        _, chances, _, _ = self._chances(scores)
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.weights["moves"]
            came.append(paths.argmax(1))
            best = paths.max(1) + scores[:, t]
        path = [best.argmax(1)]
        for step in reversed(came):
            path.append(step[np.arange(len(step)), path[-1]])
        labels = np.stack(path[::-1], axis=1)
        sure = np.take_along_axis(chances, labels[:, :, None], 2)[:, :, 0]
        return [self._spans_of(row, own) for row, own in zip(labels, sure)]

    def _spans_of(self, labels: np.ndarray, sure: np.ndarray) -> list[tuple[str, int, int, float]]:
        found, start, further = [], None, 0
        for t, label in enumerate([*labels.tolist(), 0]):
            if start is not None and label != further:
                found.append((self.kinds[further // 2 - 1], start, t, float(sure[start:t].mean())))
                start = None
            # A span that began before the window shows only its further characters.
            if label % 2 == 1 or (t == 0 and label):
                start, further = t, label + label % 2
        return found
