"""A character tagger: a bidirectional LSTM with CRF transitions, in numpy.

Each character gets a score for every tag from one LSTM that reads the window
forwards and one that reads it backwards. Transition scores tie neighbouring tags
together; training maximises the likelihood of whole tag sequences and decoding finds the best one.
"""

from __future__ import annotations

import numpy as np

#: Characters beyond ASCII share the last code; 0 fills windows up.
CODES, HIDDEN = 130, 16


def character_codes(texts: list[str], length: int) -> np.ndarray:
    """Texts as rows of character codes, filled with 0."""
    out = np.zeros((len(texts), length), np.int64)
    for row, text in zip(out, texts):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[:length]
        row[: len(codes)] = np.minimum(codes + 1, CODES - 1)
    return out


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class CharacterTagger:
    """Weights of the tagger; ``tags`` counts the tags, the first of which means nothing."""

    def __init__(self, tags: int, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        bias = np.zeros((2, 1, 4 * HIDDEN))
        bias[:, :, HIDDEN : 2 * HIDDEN] = 1  # remember at first
        self.weights = {
            "letter": rng.normal(0, 0.3, (2, CODES, 4 * HIDDEN)), "state": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN, 4 * HIDDEN)), "bias": bias,
            "out": rng.normal(0, 0.2, (2 * HIDDEN, tags)), "out_bias": np.zeros(tags), "step": np.zeros((tags, tags)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def emissions(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Tag scores (window, character, tag); ``keep`` collects what training needs."""
        w = self.weights
        both = np.stack([codes, codes[:, ::-1]])
        n, length = codes.shape
        h = c = np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((2, length, n, HIDDEN), np.float32)
        for t in range(length):
            gates = np.stack([w["letter"][d][both[d, :, t]] for d in (0, 1)]) + h @ w["state"] + w["bias"]
            ifo = 0.5 * (1 + np.tanh(0.5 * gates[..., : 3 * HIDDEN]))
            i, f, o = ifo[..., :HIDDEN], ifo[..., HIDDEN : 2 * HIDDEN], ifo[..., 2 * HIDDEN :]
            g = np.tanh(gates[..., 3 * HIDDEN :])
            before, h_before = c, h
            c = f * c + i * g
            tc = np.tanh(c)
            h = o * tc
            states[:, t] = h
            if keep is not None:
                keep.append((i, f, o, g, before, tc, h_before))
        joined = np.concatenate([states[0], states[1, ::-1]], -1)
        if keep is not None:
            keep.append((both, joined))
        return (joined @ w["out"] + w["out_bias"]).transpose(1, 0, 2)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its slope for each weight."""
        w, keep = self.weights, []
        scores = self.emissions(codes, keep)
        n, length, kinds = scores.shape
        step = w["step"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _logsumexp(ahead[:, t - 1, :, None] + step, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            behind[:, t] = _logsumexp(step + (behind[:, t + 1] + scores[:, t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[:, -1], 1)
        slope = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
        rows, places = np.arange(n)[:, None], np.arange(length)[None, :]
        gold = scores[rows, places, tags].sum() + step[tags[:, :-1], tags[:, 1:]].sum()
        slope[rows, places, tags] -= 1
        np.subtract.at(pairs, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
        slope /= n
        both, joined = keep.pop()
        by_place = slope.transpose(1, 0, 2)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["step"] = (pairs / n).astype(np.float32)
        out["out"] = joined.reshape(-1, 2 * HIDDEN).T @ by_place.reshape(-1, kinds)
        out["out_bias"] = by_place.sum((0, 1))
        back = by_place @ w["out"].T
        into = np.stack([back[..., :HIDDEN], back[::-1, :, HIDDEN:]])
        dh = dc = np.zeros((2, n, HIDDEN), np.float32)
        state_t = w["state"].transpose(0, 2, 1)
        for t in range(length - 1, -1, -1):
            i, f, o, g, before, tc, h_before = keep[t]
            dh = dh + into[:, t]
            dc = dc + dh * o * (1 - tc * tc)
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], -1)
            out["state"] += h_before.transpose(0, 2, 1) @ gates
            out["bias"] += gates.sum(1, keepdims=True)
            for d in (0, 1):
                np.add.at(out["letter"][d], both[d, :, t], gates[d])
            dh, dc = gates @ state_t, dc * f
        return float((total.sum() - gold) / n), out

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.02, seed: int = 2) -> CharacterTagger:
        """Train with Adam on random batches of labelled windows."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for t in range(1, steps + 1):
            chosen = rng.integers(0, len(codes), batch)
            _, slopes = self.gradients(codes[chosen], tags[chosen])
            size = np.sqrt(sum(float((s * s).sum()) for s in slopes.values()))
            pace = rate * min(1, 1.2 - t / steps) * np.sqrt(1 - 0.99**t) / (1 - 0.9**t)
            for k, s in slopes.items():
                s = s * min(1, 5 / (size + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * s
                square[k] = 0.99 * square[k] + 0.01 * s * s
                self.weights[k] = (self.weights[k] - pace * mean[k] / (np.sqrt(square[k]) + 1e-6)).astype(np.float32)
        return self

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        scores = self.emissions(codes)
        n, length, _ = scores.shape
        best, came = scores[:, 0], np.zeros(scores.shape, np.int64)
        for t in range(1, length):
            options = best[:, :, None] + self.weights["step"]
            came[:, t] = options.argmax(1)
            best = options.max(1) + scores[:, t]
        tags = np.empty((n, length), np.int64)
        tags[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = came[np.arange(n), t, tags[:, t]]
        return tags
