"""Score document quality with attention-based multiple-instance learning over passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.adam import Adam, sigmoid
from tickvault.llm.folds import labelled_sample
from tickvault.llm.hashing import NOT_SPACE, Words, mix, words
from tickvault.llm.rows import keyed_text

PASSAGE_WORDS = 64
SAMPLE = 4000  # labelled documents that the model is fitted on, at most
WIDTH, ATTENTION = 24, 16
EPOCHS, BATCH, RATE, DECAY = 40, 64, 0.01, 1e-4
LAGS = 4
#: Kinds of characters whose pairs describe a passage's look; bytes beyond ASCII are letters.
KINDS = [b" \t\r", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b";:-'\"",
         b"#%&$*@^~+=", b"|", b"()[]{}<>/\\_`"]


def _kinds() -> np.ndarray:
    table = np.full(256, len(KINDS))
    for number, members in enumerate(KINDS):
        table[list(members)] = number
    return table


def passages(part: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature vectors of all passages and each row's first passage; a row without words has one zero vector.

    Features: shares of character-kind pairs, of words that repeat one of the last few, of distinct
    words, and the mean word length.
    """
    n_words = np.diff(part.bounds)
    per_row = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    first = np.append(0, np.cumsum(per_row))
    rows, total, n_kinds = part.rows, int(first[-1]), len(KINDS) + 1
    passage = first[rows] + (np.arange(len(rows)) - part.bounds[rows]) // PASSAGE_WORDS
    count = np.maximum(1, np.bincount(passage, minlength=total))
    begin = np.flatnonzero(np.append(True, passage[1:] != passage[:-1])) if len(passage) else np.zeros(0, np.int64)
    of_byte = np.full(len(part.data), -1)
    spans = np.append(part.starts[begin], len(part.data))
    of_byte[spans[0]:] = np.repeat(passage[begin], np.diff(spans))
    kind = _kinds()[part.data]
    inside = of_byte[:-1] >= 0
    pairs = np.bincount((of_byte[:-1] * n_kinds**2 + kind[:-1] * n_kinds + kind[1:])[inside], minlength=total * n_kinds**2)
    pairs = pairs.reshape(total, -1).astype(np.float32)
    pairs = np.sqrt(pairs / np.maximum(1, pairs.sum(1, keepdims=True)))
    same = [np.bincount(passage[lag:], (part.hashes[lag:] == part.hashes[:-lag]) & (passage[lag:] == passage[:-lag]), total) / count
            for lag in range(1, LAGS + 1)]
    own = np.unique(mix(part.hashes + passage.astype(np.uint64)), return_index=True)[1]
    distinct = np.bincount(passage[own], minlength=total) / count
    length = np.log1p(np.bincount(passage, part.ends - part.starts, total) / count) / 3
    return np.column_stack([pairs, *same, distinct, length]).astype(np.float32), first


class AttentionModel:
    """Gated attention over encoded passages: which passages count is learned from document labels."""

    def __init__(self, n_features: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        def start(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"encode": start(n_features, WIDTH), "shift": np.zeros(WIDTH, np.float32), "value": start(WIDTH, ATTENTION),
                        "gate": start(WIDTH, ATTENTION), "focus": start(ATTENTION), "judge": start(WIDTH), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Probability per document, whose passages are ``x[first[d]:first[d + 1]]``."""
        w, starts, n = self.weights, first[:-1], np.diff(first)
        hidden = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(hidden @ w["value"]), sigmoid(hidden @ w["gate"])
        energy = (value * gate) @ w["focus"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), n))
        attention = energy / np.repeat(np.add.reduceat(energy, starts), n)
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        return sigmoid(pooled @ w["judge"] + w["bias"]), (hidden, value, gate, attention, pooled)

    def gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, n = self.weights, np.diff(first)
        p, (hidden, value, gate, attention, pooled) = self.forward(x, first)
        error = (p - labels) / len(labels)
        d_pooled = np.repeat(error[:, None] * w["judge"], n, axis=0)
        d_attention = (d_pooled * hidden).sum(1)
        d_energy = attention * (d_attention - np.repeat(np.add.reduceat(attention * d_attention, first[:-1]), n))
        d_value = d_energy[:, None] * w["focus"] * gate * (1 - value**2)
        d_gate = d_energy[:, None] * w["focus"] * value * gate * (1 - gate)
        d_hidden = (attention[:, None] * d_pooled + d_value @ w["value"].T + d_gate @ w["gate"].T) * (1 - hidden**2)
        found = {"encode": x.T @ d_hidden, "shift": d_hidden.sum(0), "value": hidden.T @ d_value, "gate": hidden.T @ d_gate,
                 "focus": (value * gate).T @ d_energy, "judge": pooled.T @ error, "bias": error.sum(keepdims=True)}
        return {k: g + DECAY * w[k] for k, g in found.items()}


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Train on whole documents with a 0/1 label each."""
    bags = []
    for part in words(texts, NOT_SPACE):
        x, first = passages(part)
        bags += [x[a:b] for a, b in zip(first[:-1], first[1:])]
    model = AttentionModel(len(KINDS + [0])**2 + LAGS + 2, seed)
    if not bags:
        model.weights["judge"][:] = 0  # nothing learned speaks for or against any text
    steps, rng = Adam(model.weights, RATE), np.random.default_rng(seed)
    for epoch in range(EPOCHS if bags else 0):
        steps.rate = RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(len(bags))
        for at in range(0, len(bags), BATCH):
            own = order[at:at + BATCH]
            x, first = np.concatenate([bags[i] for i in own]), np.append(0, np.cumsum([len(bags[i]) for i in own]))
            steps.update(model.gradients(x, first, labels[own]))
    return model


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, sample: int = SAMPLE, text: str = "text", score: str = "score") -> DataFrame:
    """The documents with a column ``score``: how likely a document's label is 1, from its whole text alone.

    The model is fitted on at most ``sample`` rows of ``labels`` (doc_id, label) with their texts in
    ``labelled``, then applied to every document in place, without a shuffle. Null, empty and blank texts count
    as one empty passage. Without labels every score is one half. A column that is already called
    ``score`` is replaced.
    """
    found = labelled_sample(keyed_text(labelled), labels, sample)
    model = fit(found.column("text").combine_chunks(), found.column("label").to_numpy().astype(np.float32))
    model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        scores = [model.value.forward(*passages(part))[0] for part in words(texts, NOT_SPACE)]
        return pa.array(np.concatenate(scores or [np.zeros(0)]).astype(np.float64))

    return docs.withColumn(score, judge(F.col(f"`{text}`").cast("string")))
