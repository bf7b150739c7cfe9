"""Identify languages with a bidirectional gated recurrent network over bytes, trained in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.llm.adam import Adam, sigmoid
from tickvault.llm.folds import labelled_sample
from tickvault.llm.hashing import BYTE_BASE, FOLD_CASE, byte_class, run_hashes, words
from tickvault.llm.rows import keyed_text

ASCII_LETTERS = byte_class([(0x41, 0x5A), (0x61, 0x7A)])
LETTERS = ASCII_LETTERS | byte_class([(0x80, 0xFF)])
SAMPLE = 2000  # labelled documents that the network is fitted on, at most
SPAN = 24  # bytes that the network reads at a time: a word, or a piece of a longer run of letters
WIDTH = 16
STEPS, BATCH, RATE = 400, 512, 0.02
REMEMBERED = 300_000
UNKNOWN = "und"


def letter_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Folded bytes, and start, end and row of each run of letters, long runs cut into pieces; the number of rows."""
    for part in words(column, LETTERS):
        pieces = -(-(part.ends - part.starts) // SPAN)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(part.starts, pieces) + nth * SPAN
        yield FOLD_CASE[part.data], starts, np.minimum(starts + SPAN, np.repeat(part.ends, pieces)), np.repeat(part.rows, pieces), len(part.bounds) - 1


def padded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs as rows of a byte matrix, and which of its positions are theirs."""
    at = starts[:, None] + np.arange(int((ends - starts).max(initial=1)))
    mine = at < ends[:, None]
    return np.where(mine, data[np.minimum(at, len(data) - 1)], 0).astype(np.int64), mine


class ByteNetwork:
    """Two gated recurrent layers, one per reading direction, and a softmax over labels at every byte."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng, h = np.random.default_rng(seed), WIDTH
        self.labels = labels
        self.weights = {"out": 0.1 * rng.standard_normal((2 * h, len(labels))), "out_bias": np.zeros(len(labels))}
        for side in "fb":  # forward, backward
            self.weights |= {f"{side}_byte": 0.3 * rng.standard_normal((256, 3 * h)), f"{side}_gates": rng.standard_normal((h, 2 * h)) / np.sqrt(h),
                             f"{side}_state": rng.standard_normal((h, h)) / np.sqrt(h)}
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, side: str, text: np.ndarray, mine: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states after each position, and what the way back needs."""
        h, w = WIDTH, self.weights
        state, states, steps = np.zeros((len(text), h), np.float32), np.zeros((*text.shape, h), np.float32), []
        for t in range(text.shape[1]) if side == "f" else range(text.shape[1] - 1, -1, -1):
            given = w[f"{side}_byte"][text[:, t]]
            gates = sigmoid(given[:, :2 * h] + state @ w[f"{side}_gates"])
            update, reset = gates[:, :h] * mine[:, t:t + 1], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + (reset * state) @ w[f"{side}_state"])
            steps.append((t, state, gates, update, reset, new))
            state = states[:, t] = state + update * (new - state)
        return states, steps

    def positions(self, text: np.ndarray, mine: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Label probabilities at every position."""
        (f, f_steps), (b, b_steps) = (self._read(side, text, mine) for side in "fb")
        both = np.concatenate([f, b], 2)
        energy = both @ self.weights["out"] + self.weights["out_bias"]
        energy = np.exp(energy - energy.max(2, keepdims=True))
        return energy / energy.sum(2, keepdims=True), (both, f_steps, b_steps)

    def gradients(self, text: np.ndarray, mine: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over positions, by backpropagation through time."""
        h, w = WIDTH, self.weights
        p, (both, f_steps, b_steps) = self.positions(text, mine)
        p[np.arange(len(text)), :, label] -= 1
        error = p * (mine[:, :, None] / mine.sum()).astype(np.float32)
        found = {"out": np.tensordot(both, error, ((0, 1), (0, 1))), "out_bias": error.sum((0, 1))}
        d_both = error @ w["out"].T
        for side, steps, d_states in (("f", f_steps, d_both[:, :, :h]), ("b", b_steps, d_both[:, :, h:])):
            d_byte, d_gates, d_state_weights = (np.zeros_like(w[f"{side}_{x}"]) for x in ("byte", "gates", "state"))
            later = np.zeros((len(text), h), np.float32)
            for t, state, gates, update, reset, new in reversed(steps):
                later = later + d_states[:, t]
                d_new = later * update * (1 - new**2)
                d_kept = d_new @ w[f"{side}_state"].T
                d_update = later * (new - state) * update * (1 - gates[:, :h])
                d_reset = d_kept * state * reset * (1 - reset)
                d_both_gates = np.concatenate([d_update, d_reset], 1)
                d_state_weights += (reset * state).T @ d_new
                d_gates += state.T @ d_both_gates
                np.add.at(d_byte, text[:, t], np.concatenate([d_both_gates, d_new], 1))
                later = later * (1 - update) + d_kept * reset + d_both_gates @ w[f"{side}_gates"].T
            found |= {f"{side}_byte": d_byte, f"{side}_gates": d_gates, f"{side}_state": d_state_weights}
        return found


def fit(texts: pa.Array, labels: list[str], seed: int = 7) -> ByteNetwork:
    """Train on letter runs drawn evenly over labels; each position's target is its document's label."""
    names = sorted(set(labels))
    network, rng = ByteNetwork(names, seed), np.random.default_rng(seed)
    codes, row, runs, owners, data = np.searchsorted(names, labels), 0, [], [], []
    base = 0
    for folded, starts, ends, rows, n in letter_runs(texts):
        runs.append(np.stack([starts, ends]) + base)
        owners.append(codes[row + rows])
        data.append(folded)
        row, base = row + n, base + len(folded)
    if not sum(map(len, owners)):
        return network
    (starts, ends), owner, data = np.concatenate(runs, 1), np.concatenate(owners), np.concatenate(data)
    groups = [np.flatnonzero(owner == c) for c in np.unique(owner)]
    steps = Adam(network.weights, RATE)
    for step in range(STEPS):
        steps.rate = RATE * (1 - step / STEPS)
        own = np.concatenate([rng.choice(g, BATCH // len(groups) + 1) for g in groups])
        steps.update(network.gradients(*padded(data, starts[own], ends[own]), owner[own]))
    return network


class Reader:
    """Applies a network to texts; runs of letters met before are looked up instead of read again."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.known, self.sums = np.zeros(0, np.uint64), np.zeros((0, len(self.network.labels)), np.float32)

    def _label(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Position probabilities summed over each run; runs are read in order of length, which saves padding."""
        out = np.zeros((len(starts), len(self.network.labels)), np.float32)
        order = np.argsort(ends - starts, kind="stable")
        for at in range(0, len(order), 4096):
            own = order[at:at + 4096]
            text, mine = padded(data, starts[own], ends[own])
            out[own] = (self.network.positions(text, mine)[0] * mine[:, :, None]).sum(1)
        return out

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Mean position probabilities per row; zeros for rows without letters."""
        pooled = []
        for data, starts, ends, rows, n in letter_runs(column):
            keys, first, which = np.unique(run_hashes(data, starts, ends, BYTE_BASE), return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self.forget()
            new = ~np.isin(keys, self.known, assume_unique=True)
            known = np.concatenate([self.known, keys[new]])
            order = np.argsort(known)
            self.sums = np.concatenate([self.sums, self._label(data, starts[first[new]], ends[first[new]])])[order]
            self.known = known[order]
            sums = self.sums[np.searchsorted(self.known, keys)][which]
            total = np.stack([np.bincount(rows, s, n) for s in sums.T], 1) if len(rows) else np.zeros((n, len(self.network.labels)))
            pooled.append(total / np.maximum(1, np.bincount(rows, ends - starts, n))[:, None])
        return np.concatenate(pooled) if pooled else np.zeros((0, len(self.network.labels)))


def _predict(batches: Iterable[pa.RecordBatch], network) -> Iterator[pa.RecordBatch]:
    reader = Reader(network.value)
    for batch in batches:
        texts = batch.column("text")
        p = reader.probabilities(texts)
        best = p.argmax(1) if len(p) else np.zeros(0, int)
        score = p.max(1, initial=0)
        plain = np.concatenate([np.diff(x.bounds) for x in words(texts, ASCII_LETTERS)] or [np.zeros(0)])
        for row in np.flatnonzero((plain == 0) & (score > 0)):  # rare: letters beyond ASCII, or only signs
            score[row] *= any(map(str.isalpha, texts[row].as_py()))
        names = [network.value.labels[i] if s > 0 else UNKNOWN for i, s in zip(best, score)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score.astype(np.float64))], ["doc_id", "lang_pred", "score"])


def identify_languages(docs: DataFrame, labelled: DataFrame, labels: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score): the language of each whole text, and the probability given to it.

    The network reads every run of letters byte by byte in both directions and labels each position; a
    document's probabilities are the means over its positions. It is fitted on at most ``sample`` rows of
    ``labels`` (doc_id, label) with their texts in ``labelled``. Documents are never shuffled.
    Null texts and texts without a letter are ``und`` with score 0, and so is every text if there are no labels.
    """
    found = labelled_sample(keyed_text(labelled), labels, sample)
    if not len(found):
        return keyed_text(docs, key, text).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    network = docs.sparkSession.sparkContext.broadcast(fit(found.column("text").combine_chunks(), found.column("label").to_pylist()))
    rows = keyed_text(docs, key, text)
    return rows.mapInArrow(lambda b: _predict(b, network), T.StructType([
        rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
