"""A small bidirectional LSTM that tells main text from the rest of a page.

It reads the page's blocks in order, each as hashed words of its element path
and of its text and a few measures, so every block is judged in the context of
the whole page. NumPy does the training and the reading.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from shelfprice.llm.html_blocks import Block

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
MEASURES = 6
INPUTS = PATH_SIZE + WORD_SIZE + MEASURES


@lru_cache(maxsize=1 << 16)
def _slot(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % size


def features(page: list[Block]) -> np.ndarray:
    """One row per block."""
    out = np.zeros((len(page), INPUTS), np.float32)
    for row, block in zip(out, page):
        for word in block.path:
            row[_slot(word, PATH_SIZE)] = 1
        words = block.text.split()
        for word in words:
            row[PATH_SIZE + _slot(word.lower(), WORD_SIZE)] += 1 / len(words)
        size = len(block.text)
        row[-MEASURES:] = (np.log1p(size) / 8, np.log1p(len(words)) / 6, min(1, block.linked / size), min(1, 20 * sum(map(block.text.count, ".,;!?")) / size),
                           block.text[-1] in ".!?…\"”", 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights: dict[str, np.ndarray] = {"out": rng.normal(0, 0.1, (2 * HIDDEN + 1,))}
        for side in ("forth", "back"):
            self.weights[side] = rng.normal(0, 0.12, (INPUTS + HIDDEN, 4 * HIDDEN))
            self.weights[side][-1 - HIDDEN, HIDDEN:2 * HIDDEN] = 1  # remember at first

    def _run(self, side: str, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction for pages x blocks x inputs; padding leaves the state as it is."""
        weights, (pages, length, _) = self.weights[side], x.shape
        fed = x @ weights[:INPUTS]
        h = c = np.zeros((pages, HIDDEN))
        states, trace = np.zeros((pages, length, HIDDEN)), []
        for t in range(length) if side == "forth" else reversed(range(length)):
            gates = fed[:, t] + h @ weights[INPUTS:]
            i, f, o = (_sigmoid(gates[:, n * HIDDEN:(n + 1) * HIDDEN]) for n in range(3))
            g, on = np.tanh(gates[:, 3 * HIDDEN:]), real[:, t, None]
            now = np.where(on, f * c + i * g, c)
            trace.append((t, i, f, o, g, c, h, now, on))
            c, h = now, np.where(on, o * np.tanh(now), h)
            states[:, t] = h
        return states, trace

    def _chances(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[str, list]]:
        (forth, one), (back, two) = (self._run(side, x, real) for side in ("forth", "back"))
        both = np.concatenate((forth, back, np.ones((*real.shape, 1))), axis=2)
        return _sigmoid(both @ self.weights["out"]), both, {"forth": one, "back": two}

    def _slopes(self, x: np.ndarray, real: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of the real blocks."""
        chances, both, traces = self._chances(x, real)
        error = np.where(real, chances - truth, 0) / real.sum()
        slopes = {"out": np.einsum("pt,pth->h", error, both)}
        for n, side in enumerate(("forth", "back")):
            weights = self.weights[side]
            from_out = error[:, :, None] * self.weights["out"][n * HIDDEN:(n + 1) * HIDDEN]
            slope, dh, dc = np.zeros_like(weights), 0.0, 0.0
            for t, i, f, o, g, c, h, now, on in reversed(traces[side]):
                dh = dh + from_out[:, t]
                wave = np.tanh(now)
                into = np.where(on, dh * o * (1 - wave**2), 0) + dc
                gates = np.where(on, np.concatenate((into * g * i * (1 - i), into * c * f * (1 - f), dh * wave * o * (1 - o), into * i * (1 - g**2)), axis=1), 0)
                slope[:INPUTS] += x[:, t].T @ gates
                slope[INPUTS:] += h.T @ gates
                dc = np.where(on, into * f, dc)
                dh = np.where(on, gates @ weights[INPUTS:].T, dh)
            slopes[side] = slope
        return slopes

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 0.01, batch: int = 32, seed: int = 2) -> Labeller:
        """Adam over batches of pages of similar length; each page is its features and its labels."""
        rng = np.random.default_rng(seed)
        mean, spread = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        step = 0
        order = sorted(range(len(pages)), key=lambda p: len(pages[p][0]))
        groups = [order[i:i + batch] for i in range(0, len(order), batch)]
        for epoch in range(epochs):
            for g in rng.permutation(len(groups)):
                x, real = pad([pages[p][0] for p in groups[g]])
                truth, _ = pad([pages[p][1][:, None] for p in groups[g]])
                step += 1
                for k, slope in self._slopes(x, real, truth[:, :, 0]).items():
                    mean[k] += 0.1 * (slope - mean[k])
                    spread[k] += 0.01 * (slope**2 - spread[k])
                    size = rate * (1 - epoch / epochs) / (1 - 0.9**step)
                    self.weights[k] -= size * mean[k] / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def main_text(self, pages: list[list[Block]], most: int = 20_000) -> Iterator[tuple[int, np.ndarray]]:
        """For each page that has blocks, its number and which blocks are main text. About ``most`` blocks are read at once."""
        order = sorted((n for n, p in enumerate(pages) if p), key=lambda n: len(pages[n]))
        while order:
            length = len(pages[order[-1]])
            now, order = order[-max(1, most // length):], order[:-max(1, most // length)]
            chances, _, _ = self._chances(*pad([features(pages[n]) for n in now]))
            yield from ((n, row[:len(pages[n])] > 0.5) for n, row in zip(now, chances))


def pad(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Equal lengths for a batch, and which places are real."""
    length = max(map(len, rows))
    out, real = np.zeros((len(rows), length, rows[0].shape[1])), np.zeros((len(rows), length), bool)
    for n, row in enumerate(rows):
        out[n, :len(row)], real[n, :len(row)] = row, True
    return out, real
