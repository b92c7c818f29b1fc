"""A small gated recurrent language model in NumPy with a class-factored softmax.

A token is one of ``WORDS`` frequent words or one of ``RARE_TOKENS`` that stand for all
rare words of a kind. Tokens are dealt into classes of ``PER_CLASS``, and those for rare words
are the last class. The output is the chance of the next token's class times the token's
chance within it. Which rare word it is, is up to the caller.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PER_CLASS = RARE_TOKENS = 64
WORDS = 64 * PER_CLASS
TOKENS = WORDS + RARE_TOKENS
CLASSES = TOKENS // PER_CLASS
HIDDEN = 24
# Tokens whose chances are worked out together.
SCORED_AT_ONCE = 1 << 13


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


# Scores of at most this size are summed up as they are: their exponentials do not overflow.
SAFE_SCORE = 80


def _largest(weights: np.ndarray) -> float:
    """No score under these weights is larger, as no part of a state is larger than 1."""
    return float(np.abs(weights).sum(-1).max())


def _exponentials(scores: np.ndarray) -> np.ndarray:
    """In place; returns the sum of each row."""
    np.exp(scores, out=scores)
    return scores @ np.ones(scores.shape[1], np.float32)


def _to_chances(scores: np.ndarray, largest: float) -> None:
    """Softmax in place."""
    if not largest < SAFE_SCORE:
        scores -= scores.max(-1, keepdims=True)
    scores *= (1 / _exponentials(scores))[:, None]


def _log_chance(scores: np.ndarray, wanted: np.ndarray, largest: float) -> np.ndarray:
    """The log of each row's softmax at one place; changes ``scores``."""
    if not largest < SAFE_SCORE:
        scores -= scores.max(-1, keepdims=True)
    own = scores[np.arange(len(scores)), wanted]
    return own - np.log(_exponentials(scores))


def _by_class(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, slice]]]:
    """Each token's class, the tokens' places in order of class, and the stretch of each class there."""
    group = (tokens // PER_CLASS).astype(np.uint8)
    ends = np.cumsum(np.bincount(group, minlength=CLASSES)).tolist()
    stretches = [(k, slice(low, high)) for k, (low, high) in enumerate(zip([0, *ends], ends, strict=False)) if high > low]
    return group, np.argsort(group, kind="stable"), stretches


class GatedModel:
    """Parameters: ``inputs`` maps a token straight to what it adds to the three gates.

    The last column of ``classes`` and ``words`` is added to every score, so the output
    layer takes states with a last column of ones.
    """

    names = ("inputs", "gates", "candidate", "classes", "words")

    def __init__(self, counts: np.ndarray, seed: int = 7):
        """Start from the counts of all tokens, so that an untrained model knows frequencies."""
        counts = counts.reshape(CLASSES, PER_CLASS)
        draw = np.random.default_rng(seed)
        small = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        self.inputs = small(TOKENS, 3 * HIDDEN)
        self.gates = small(HIDDEN, 2 * HIDDEN)
        self.candidate = small(HIDDEN, HIDDEN)
        self.classes = np.zeros((CLASSES, HIDDEN + 1), np.float32)
        self.classes[:, -1] = np.log(counts.sum(1) + 0.5)
        self.words = np.zeros((CLASSES, PER_CLASS, HIDDEN + 1), np.float32)
        self.words[:, :, -1] = np.log(counts + 0.1)
        # Sums of squared slopes, kept from one call of train to the next. They start low, so that
        # words that are seen only a few times still move far enough.
        self.memory = {name: np.full(getattr(self, name).shape, 1e-5, np.float32) for name in self.names}

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, name).ravel() for name in self.names])

    def load(self, values: np.ndarray) -> None:
        for name in self.names:
            shape = getattr(self, name).shape
            own, values = np.split(values, [int(np.prod(shape))])
            setattr(self, name, own.reshape(shape).astype(np.float32))

    def step(self, state: np.ndarray, given: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after tokens with the rows ``given`` of ``inputs``, and the gates that led to it."""
        both = state @ self.gates
        both += given[:, : 2 * HIDDEN]
        _sigmoid(both)
        keep, reset = both[:, :HIDDEN], both[:, HIDDEN:]
        new = (reset * state) @ self.candidate
        new += given[:, 2 * HIDDEN :]
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, both, new

    def log_chances(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Natural log of each token's chance after the given states."""
        states = _with_ones(states)
        group, order, stretches = _by_class(tokens)
        out = _log_chance(states @ self.classes.T, group, _largest(self.classes))
        states, scores = states[order], np.empty((len(order), PER_CLASS), np.float32)
        for k, part in stretches:
            np.matmul(states[part], self.words[k].T, out=scores[part])
        out[order] += _log_chance(scores, tokens[order] % PER_CLASS, _largest(self.words))
        return out

    def score(self, tokens: np.ndarray, at: np.ndarray, first: int, window: int = 32) -> np.ndarray:
        """Log chance of each whole text ``tokens[at[i]:at[i + 1]]``, none of them empty.

        Texts run side by side, longest first, and each one's state is carried from
        window to window. ``first`` is the token that stands before a text.
        """
        size = np.diff(at)
        order = np.argsort(-size, kind="stable")
        size, begin = size[order], at[:-1][order]
        state = np.zeros((len(size), HIDDEN), np.float32)
        total = np.zeros(len(size))
        before = np.full(len(size), first)
        for low in range(0, int(size.max(initial=0)), window):
            states, wanted, rows = [], [], []
            for t in range(low, low + window):
                n = int(np.searchsorted(-size, -t))  # texts longer than t
                if not n:
                    break
                state = self.step(state[:n], self.inputs.take(before[:n], 0))[0]
                before = tokens[begin[:n] + t]
                states.append(state)
                wanted.append(before)
                rows.append(np.arange(n))
            states, wanted, rows = (np.concatenate(x) for x in (states, wanted, rows))
            for k in range(0, len(rows), SCORED_AT_ONCE):
                part = slice(k, k + SCORED_AT_ONCE)
                total += np.bincount(rows[part], self.log_chances(states[part], wanted[part]), len(total))
        out = np.empty(len(total))
        out[order] = total
        return out

    def train(self, windows: Iterator[tuple[np.ndarray, np.ndarray]], rate: float = 0.2) -> None:
        """Truncated backpropagation through time with Adagrad.

        ``windows`` yields tokens of shape (lanes, steps + 1) and, per lane, whether
        its state continues that of the window before.
        """
        state = None
        for tokens, goes_on in windows:
            lanes, steps = tokens.shape[0], tokens.shape[1] - 1
            state = np.zeros((lanes, HIDDEN), np.float32) if state is None else state * goes_on[:, None]
            tokens = tokens.T
            given = self.inputs.take(tokens[:-1], 0)
            states, seen = [state], []
            for t in range(steps):
                state, *gates = self.step(state, given[t])
                states.append(state)
                seen.append(gates)
            read, slopes = self._slopes(tokens, np.stack(states), *(np.stack(x) for x in zip(*seen, strict=True)))
            for name, slope in slopes.items():
                slope *= 1 / lanes
                np.clip(slope, -1, 1, out=slope)
                values, memory = getattr(self, name), self.memory[name]
                own = memory.take(read, 0) if name == "inputs" else memory
                own += slope * slope
                slope *= rate
                slope /= np.sqrt(own)
                if name == "inputs":
                    memory[read] = own
                    values[read] = values.take(read, 0) - slope
                else:
                    values -= slope

    def _slopes(self, tokens: np.ndarray, states: np.ndarray, both: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The tokens read, and each parameter's slope; that of ``inputs`` has only their rows.

        All arguments have one entry per step first, ``tokens`` and ``states`` one more.
        """
        steps, lanes = new.shape[:2]
        out = {}
        # Output layer, for all steps at once.
        after = _with_ones(states[1:].reshape(-1, HIDDEN))
        wanted = tokens[1:].ravel()
        group, order, stretches = _by_class(wanted)
        error = after @ self.classes.T
        _to_chances(error, _largest(self.classes))
        error[np.arange(len(group)), group] -= 1
        out["classes"] = error.T @ after
        back = error @ self.classes[:, :HIDDEN]
        # Tokens within their classes, sorted so that each class is one stretch.
        after = after.take(order, 0)
        error = np.empty((len(order), PER_CLASS), np.float32)
        for k, part in stretches:
            np.matmul(after[part], self.words[k].T, out=error[part])
        _to_chances(error, _largest(self.words))
        error[np.arange(len(order)), wanted[order] % PER_CLASS] -= 1
        out["words"] = np.zeros_like(self.words)
        more = np.empty_like(after)
        for k, part in stretches:
            np.matmul(error[part].T, after[part], out=out["words"][k])
            np.matmul(error[part], self.words[k], out=more[part])
        back[order] += more[:, :HIDDEN]
        back = back.reshape(steps, lanes, HIDDEN)
        # Recurrent layer, from the last step to the first.
        before, keep, reset = states[:-1], both[:, :, :HIDDEN], both[:, :, HIDDEN:]
        held = reset * before
        to_new = (1 - keep) * (1 - new * new)
        to_gates = both * (1 - both)
        to_gates[:, :, :HIDDEN] *= before - new
        to_gates[:, :, HIDDEN:] *= before
        later = np.zeros((lanes, HIDDEN), np.float32)
        given = np.empty((steps, lanes, 3 * HIDDEN), np.float32)
        for t in range(steps - 1, -1, -1):
            later += back[t]
            gates, d_new = given[t, :, : 2 * HIDDEN], later * to_new[t]
            d_reset = d_new @ self.candidate.T
            np.multiply(later, to_gates[t, :, :HIDDEN], out=gates[:, :HIDDEN])
            np.multiply(d_reset, to_gates[t, :, HIDDEN:], out=gates[:, HIDDEN:])
            given[t, :, 2 * HIDDEN :] = d_new
            later *= keep[t]
            d_reset *= reset[t]
            later += d_reset
            later += gates @ self.gates.T
        given = given.reshape(-1, 3 * HIDDEN)
        out["gates"] = before.reshape(-1, HIDDEN).T @ given[:, : 2 * HIDDEN]
        out["candidate"] = held.reshape(-1, HIDDEN).T @ given[:, 2 * HIDDEN :]
        read = tokens[:-1].ravel().astype(np.uint16)
        order = np.argsort(read, kind="stable")
        read, first = np.unique(read[order], return_index=True)
        out["inputs"] = np.add.reduceat(given.take(order, 0), first)
        return read, out


def _with_ones(states: np.ndarray) -> np.ndarray:
    out = np.ones((len(states), HIDDEN + 1), np.float32)
    out[:, :HIDDEN] = states
    return out
