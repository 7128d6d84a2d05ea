"""Language identification with a small convolutional network over bytes.

Texts are read in windows of a fixed number of bytes. Filters of several widths slide over a window, the
greatest response of each is kept, and a softmax over those gives the window's languages. A text gets
the mean of its windows' log-probabilities. Filters act on bytes directly, so a response is a sum of table
entries, and the tables of two neighbouring bytes are added up once per model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
_WINDOWS_AT_ONCE = 32


def _windows(texts: list[str | None], size: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of ``size`` bytes, the last of each padded with blanks, and the text of each window."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        data = np.frombuffer((text or "").encode(), np.uint8)
        count = max(1, -(-len(data) // size))
        padded = np.full(count * size, 32, np.uint8)
        padded[: len(data)] = data
        parts.append(padded.reshape(count, size))
        owner.append(np.full(count, i))
    return np.concatenate(parts), np.concatenate(owner)


@dataclass
class ByteNetwork:
    """``filters[k][j]`` is the 256 x FILTERS table of place j in filters of width ``WIDTHS[k]``."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    _pairs: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_pairs": []}

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """For each width, the responses at every place of every window."""
        if not self._pairs:
            for table in self.filters:
                pairs = [(table[j][:, None, :] + table[j + 1][None, :, :]).reshape(-1, FILTERS) for j in range(0, len(table) - 1, 2)]
                self._pairs.append(pairs + ([table[-1]] if len(table) % 2 else []))
        pair_codes = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        out = []
        for width, tables in zip(WIDTHS, self._pairs):
            places = windows.shape[1] - width + 1
            total = tables[0].take(pair_codes[:, :places], axis=0)
            for j, table in enumerate(tables[1:], 1):
                codes = pair_codes if len(table) > 256 else windows
                total += table.take(codes[:, 2 * j : 2 * j + places], axis=0)
            out.append(total)
        return out

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(windows), _WINDOWS_AT_ONCE):
            pooled = np.concatenate([r.max(axis=1) for r in self._responses(windows[at : at + _WINDOWS_AT_ONCE])], axis=1)
            logits = np.maximum(pooled, 0) @ self.dense + self.bias
            logits -= logits.max(axis=1, keepdims=True)
            out.append(logits - np.log(np.exp(logits).sum(axis=1, keepdims=True)))
        return np.concatenate(out)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        windows, owner = _windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, owner, self.log_probabilities(windows))
        mean = total / np.bincount(owner, minlength=len(texts))[:, None]
        odds = np.exp(mean - mean.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        return [self.languages[i] for i in odds.argmax(axis=1)], odds.max(axis=1)


def fit_language(texts: list[str], labels: list[str], windows_per_text: int = 4, steps: int = 1200, rate: float = 0.01) -> ByteNetwork:
    """Train on evenly spread windows of each text with Adam; only the place of each maximum receives a gradient."""
    random = np.random.default_rng(7)
    languages = sorted(set(labels))
    windows, owner = _windows(texts)
    order = np.arange(len(owner)) - np.searchsorted(owner, owner)
    sizes = np.bincount(owner)[owner]
    kept = order % np.maximum(1, sizes // windows_per_text) == 0
    windows, target = windows[kept], np.array([languages.index(x) for x in labels])[owner[kept]]
    tables = [random.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
    state = [*tables, dense, np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    step = 0
    for _ in range(-(-steps * 64 // len(windows))):
        for batch in np.array_split(random.permutation(len(windows)), -(-len(windows) // 64)):
            x, y, rows = windows[batch], target[batch], np.arange(len(batch))
            responses = [sum(t[j][x[:, j : x.shape[1] - len(t) + 1 + j]] for j in range(len(t))) for t in state[:-2]]
            best = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([np.take_along_axis(r, b[:, None, :], 1)[:, 0] for r, b in zip(responses, best)], axis=1)
            active = np.maximum(pooled, 0)
            logits = active @ state[-2] + state[-1]
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[rows, y] -= 1
            error /= len(batch)
            back = (error @ state[-2].T) * (pooled > 0)
            gradients = []
            for k, (table, at) in enumerate(zip(state[:-2], best)):
                gradient = np.zeros_like(table)
                for j in range(len(table)):
                    np.add.at(gradient[j], (x[rows[:, None], at + j], np.arange(FILTERS)), back[:, k * FILTERS : (k + 1) * FILTERS])
                gradients.append(gradient)
            step += 1
            for p, g, m, v in zip(state, [*gradients, active.T @ error, error.sum(axis=0)], first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(languages, state[:-2], state[-2], state[-1])
