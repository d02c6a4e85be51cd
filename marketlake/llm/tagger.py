"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

import numpy as np

SYMBOLS = 130
TAGS = 3
"""Outside, begin, inside."""


def encode(text: str, width: int | None = None) -> np.ndarray:
    """ASCII codes; 128 stands for every other character, 129 pads."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    out = np.full(width or len(codes), SYMBOLS - 1, np.int64)
    out[: len(codes)] = np.minimum(codes, 128)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """``weights``: inputs (2, symbols, 4h), recurrent (2, h, 4h), output (2h, tags), bias, transitions."""

    def __init__(self, hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "input": draw(2, SYMBOLS, 4 * hidden), "recurrent": draw(2, hidden, 4 * hidden), "output": draw(2 * hidden, TAGS),
            "bias": np.zeros(TAGS, np.float32), "transitions": np.zeros((TAGS, TAGS), np.float32),
        }

    def _run(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (2, batch, time, h), the second direction reversed, and what training needs."""
        both = np.stack([codes, codes[:, ::-1]])
        n, time, h = len(codes), codes.shape[1], self.hidden
        state = cell = np.zeros((2, n, h), np.float32)
        states, tape = np.empty((2, n, time, h), np.float32), []
        for t in range(time):
            gates = np.stack([self.weights["input"][d][both[d, :, t]] for d in (0, 1)]) + state @ self.weights["recurrent"]
            opened, new = _sigmoid(gates[..., : 3 * h]), np.tanh(gates[..., 3 * h :])
            keep, write, show = opened[..., :h], opened[..., h : 2 * h], opened[..., 2 * h :]
            before, cell = (state, cell), keep * cell + write * new
            squashed = np.tanh(cell)
            state = show * squashed
            states[:, :, t] = state
            tape.append((*before, keep, write, show, new, squashed))
        return states, tape

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (batch, time, tags). Each gate lies in one piece, and one ``tanh`` serves all four."""
        h, (n, time), w = self.hidden, codes.shape, self.weights
        # sigmoid(x) = (tanh(x / 2) + 1) / 2. The outer halves are taken once: on the cell and on what reads the state.
        half = np.array([0.5, 0.5, 0.5, 1], np.float32)[:, None, None]
        steps = np.ascontiguousarray(codes.T)
        total = np.tile(w["bias"], (time, n, 1))
        gates, inputs = np.empty((2, 4, n, h), np.float32)
        for d in (0, 1):
            table, recurrent = (np.ascontiguousarray(w[k][d].reshape(-1, 4, h).transpose(1, 0, 2) * half) for k in ("input", "recurrent"))
            recurrent, output = recurrent / 2, w["output"][d * h : (d + 1) * h] / 2
            state, cell = np.zeros((2, n, h), np.float32)
            for t in range(time) if d == 0 else reversed(range(time)):
                np.matmul(state, recurrent, out=gates)
                table.take(steps[t], axis=1, out=inputs, mode="clip")
                gates += inputs
                np.tanh(gates, out=gates)
                gates[:3] += 1
                keep, write, show, new = gates
                cell *= keep
                new *= write
                cell += new
                cell *= 0.5
                np.tanh(cell, out=state)
                state *= show
                total[t] += state @ output
        return total.transpose(1, 0, 2)

    def _gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of ``tags``."""
        w, h, (n, time) = self.weights, self.hidden, codes.shape
        states, tape = self._run(codes)
        joined = np.concatenate([states[0], states[1][:, ::-1]], axis=2)
        scores, moves = joined @ w["output"] + w["bias"], w["transitions"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, time):
            ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t]
            behind[:, -t - 1] = _logsum(moves + (scores[:, -t] + behind[:, -t])[:, None, :], 2)
        total = _logsum(ahead[:, -1], 1)
        d_scores = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        d_scores[np.arange(n)[:, None], np.arange(time), tags] -= 1
        d_scores /= n
        out = {"transitions": pairs / n, "output": np.einsum("nth,ntk->hk", joined, d_scores), "bias": d_scores.sum(axis=(0, 1))}
        d_joined = d_scores @ w["output"].T
        d_states = np.stack([d_joined[..., :h], d_joined[:, ::-1, h:]])
        both = np.stack([codes, codes[:, ::-1]])
        out["recurrent"], by_step = np.zeros_like(w["recurrent"]), np.empty((2, n, time, 4 * h), np.float32)
        d_state = d_cell = np.zeros((2, n, h), np.float32)
        for t in reversed(range(time)):
            state, cell, keep, write, show, new, squashed = tape[t]
            d_state = d_state + d_states[:, :, t]
            d_cell = d_cell + d_state * show * (1 - squashed**2)
            d_gates = np.concatenate([
                d_cell * cell * keep * (1 - keep), d_cell * new * write * (1 - write),
                d_state * squashed * show * (1 - show), d_cell * write * (1 - new**2),
            ], axis=2)
            by_step[:, :, t] = d_gates
            out["recurrent"] += state.transpose(0, 2, 1) @ d_gates
            d_state, d_cell = d_gates @ w["recurrent"].transpose(0, 2, 1), d_cell * keep
        seen = (both.reshape(2, 1, -1) == np.arange(SYMBOLS)[:, None]).astype(np.float32)
        out["input"] = seen @ by_step.reshape(2, n * time, -1)
        return out

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 160, batch: int = 64, rate: float = 0.03, seed: int = 0) -> None:
        """Adam over random batches; the rate falls to zero."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            for k, g in self._gradients(codes[rows], tags[rows]).items():
                g = np.clip(g, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] = (self.weights[k] - rate * (1 - (step - 1) / steps) * move).astype(np.float32)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best tag sequence (Viterbi) for the scores (time, tags) of one text.

        A run of tags is in the best sequence only if it gains more than it costs to enter
        and leave it. Where no run can, the tag is outside, and only the rest is searched.
        """
        moves = self.weights["transitions"].astype(np.float64)
        enter, leave, stay = (m.max() - moves[0, 0] for m in (moves[0, 1:], moves[1:, 0], moves[1:, 1:]))
        gain = (np.maximum(scores[:, 1], scores[:, 2]) - scores[:, 0]).astype(np.float64) + stay
        gain[0] += max(0, -enter)
        gain[-1] += max(0, -leave)
        total = np.cumsum(gain)
        before = total - gain
        most = np.maximum.accumulate(total[::-1])[::-1] - np.minimum.accumulate(before)
        open_ = np.concatenate([[False], most + enter + leave - stay > -1e-3, [False]])
        tags = np.zeros(len(scores), np.int64)
        edges = np.flatnonzero(open_[1:] != open_[:-1])
        for start, stop in edges.reshape(-1, 2).tolist():
            first, last = max(start - 1, 0), min(stop + 1, len(scores))
            own = scores[first:last].astype(np.float64)
            own[: start - first, 1:] = own[len(own) - (last - stop) :, 1:] = -np.inf
            tags[first:last] = self._search(own, moves)
        return tags

    def _search(self, scores: np.ndarray, moves: np.ndarray) -> list[int]:
        (a, b, c), (d, e, f), (g, h, i) = moves.T.tolist()
        rows = scores.tolist()
        (x, y, z), back = rows[0], []
        for p, q, r in rows[1:]:
            ways = (x + a, y + b, z + c), (x + d, y + e, z + f), (x + g, y + h, z + i)
            x, y, z = map(max, ways)
            back.append((ways[0].index(x), ways[1].index(y), ways[2].index(z)))
            x, y, z = x + p, y + q, z + r
        tags = [(x, y, z).index(max(x, y, z))]
        for step in reversed(back):
            tags.append(step[tags[-1]])
        return tags[::-1]
